-- uses: site_metrics_refresh
SELECT *, count(*) OVER versions - 1 AS archived_versions
FROM site_metrics_refresh
WINDOW versions AS (PARTITION BY site_id, month_start)
QUALIFY updated_at = max(updated_at) OVER versions
