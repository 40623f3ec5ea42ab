-- uses: changes_by_run
SELECT DISTINCT ON (run_no, opportunity_id, field, day) *
FROM changes_by_run
WHERE NOT tied
ORDER BY createddate DESC, id DESC
