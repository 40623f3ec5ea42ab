-- uses: activity_events, runs
SELECT run_no, site_id, month_start, {{ sum(if(measure = '@', records, 0))::BIGINT AS @ }}
FROM (
    SELECT run_no, site_id, month_start, measure,
        count(DISTINCT pallet_id) + count(*) FILTER (pallet_id IS NULL) AS records
    FROM activity_events JOIN runs ON known_at <= sees_until
    GROUP BY ALL
)
GROUP BY ALL
