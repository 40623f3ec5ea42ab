-- uses: site_metrics_by_run
SELECT * EXCLUDE (run_no)
FROM site_metrics_by_run
QUALIFY run_no = min(run_no) OVER (PARTITION BY site_id, month_start) OR month_start = date_trunc('month', updated_at)
