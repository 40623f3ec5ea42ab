-- uses: activity_records
SELECT *, last_day(created_at) AS last_day, (loaded_at::DATE - last_day(created_at))::INTEGER AS days_late
FROM activity_records
WHERE days_late > 0
