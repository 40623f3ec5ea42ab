-- uses: logged_values_by_run
SELECT * EXCLUDE (run_no) FROM logged_values_by_run WHERE run_no = 3
