-- uses: opportunity_snapshots
WITH first_run AS (SELECT * EXCLUDE (run_no) FROM snapshots_by_run WHERE run_no = 1)
SELECT *, TIMESTAMP '2024-05-10 12:00' AS updated_at FROM (FROM opportunity_snapshots INTERSECT FROM first_run)
UNION ALL
SELECT *, TIMESTAMP '2024-06-14 12:00' FROM (FROM opportunity_snapshots EXCEPT FROM first_run)
