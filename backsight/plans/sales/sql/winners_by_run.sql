-- uses: ties_by_run
SELECT DISTINCT ON (run_no, opportunity_id, field, createddate) *
FROM ties_by_run
ORDER BY superseded, id DESC
