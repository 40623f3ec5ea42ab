-- uses: site_metrics_by_run
SELECT * EXCLUDE (run_no) FROM site_metrics_by_run WHERE run_no = 3
