-- uses: site_monthly_metrics
SELECT site_id, month_start, {{ @ }}, list_sum([{{ @ }}])::BIGINT AS activity
FROM site_monthly_metrics
WHERE month_start <= DATE '2024-05-01'
