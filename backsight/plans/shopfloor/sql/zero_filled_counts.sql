-- uses: site_monthly_metrics
SELECT site_id, month_start, {{ @ }} FROM site_monthly_metrics
