-- uses: snapshots_by_run
SELECT * EXCLUDE (run_no) FROM snapshots_by_run WHERE run_no = 3
