-- uses: changes_by_run
SELECT run_no, opportunity_id, list(DISTINCT field) AS logged FROM changes_by_run GROUP BY ALL
