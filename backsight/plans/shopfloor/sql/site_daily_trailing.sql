-- uses: activity_events, site_hierarchy
WITH daily AS (
    SELECT site_id, created_at::DATE AS activity_date,
        count(DISTINCT pallet_id) + count(*) FILTER (pallet_id IS NULL) AS records
    FROM activity_events
    GROUP BY ALL
)
SELECT site_id, activity_date, coalesce(records, 0) AS activity,
    (sum(activity) OVER (site ROWS 6 PRECEDING))::BIGINT AS trailing_7d,
    (sum(activity) OVER (site ROWS 27 PRECEDING))::BIGINT AS trailing_28d
FROM (
    SELECT site_id, unnest(generate_series(DATE '2020-01-01', DATE '2024-06-14', INTERVAL 1 DAY))::DATE AS activity_date
    FROM site_hierarchy
)
LEFT JOIN daily USING (site_id, activity_date)
WINDOW site AS (PARTITION BY site_id ORDER BY activity_date)
