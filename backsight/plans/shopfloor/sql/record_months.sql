-- uses: activity_records
SELECT record_type, date_trunc('month', created_at)::DATE AS month_start,
    date_trunc('month', loaded_at)::DATE AS loaded_month, count(*) AS records
FROM activity_records
GROUP BY ALL
