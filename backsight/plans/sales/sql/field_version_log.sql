-- uses: versions_by_run
SELECT * EXCLUDE (run_no) FROM versions_by_run WHERE run_no = 3
