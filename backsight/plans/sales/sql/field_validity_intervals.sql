-- uses: intervals_by_run
SELECT * EXCLUDE (run_no) FROM intervals_by_run WHERE run_no = 3
