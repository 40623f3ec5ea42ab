-- uses: site_metrics_compaction, site_monthly_metrics
SELECT *, source_count - stored_count AS missed
FROM (
    SELECT site_id, month_start, unnest([{{ '@' }}]) AS measure, frozen.updated_at AS frozen_at,
        unnest([{{ frozen.@ }}]) AS stored_count, unnest([{{ recounted.@ }}]) AS source_count
    FROM site_metrics_compaction frozen JOIN site_monthly_metrics recounted USING (site_id, month_start)
)
WHERE month_start <= DATE '2024-05-01' AND source_count <> stored_count
