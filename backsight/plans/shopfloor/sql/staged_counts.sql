-- uses: counts_by_run
SELECT * EXCLUDE (run_no) FROM counts_by_run WHERE run_no = 3
