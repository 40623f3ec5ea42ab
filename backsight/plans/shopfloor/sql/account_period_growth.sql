-- uses: growth_by_run
SELECT * EXCLUDE (run_no) FROM growth_by_run WHERE run_no = 0 AND month_start <= updated_at
