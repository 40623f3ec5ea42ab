-- uses: activity_events
SELECT site_id, month_start, measure
FROM activity_events
QUALIFY pallet_id IS NULL OR row_number() OVER (PARTITION BY pallet_id, site_id, month_start) = 1
