-- uses: rolling_by_run
SELECT * EXCLUDE (run_no) FROM rolling_by_run WHERE run_no = 0
