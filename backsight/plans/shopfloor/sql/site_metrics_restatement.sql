-- uses: site_monthly_metrics
SELECT latest.* REPLACE (coalesce(unchanged.updated_at, latest.updated_at) AS updated_at)
FROM site_monthly_metrics latest
LEFT JOIN (FROM site_metrics_by_run WHERE run_no = 1) unchanged USING (site_id, month_start, {{ @ }})
