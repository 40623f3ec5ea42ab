-- uses: site_metrics_refresh
SELECT * FROM site_metrics_refresh WHERE updated_at = TIMESTAMP '2024-06-14 12:00'
