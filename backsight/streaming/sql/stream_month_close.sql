SELECT site_id, date_trunc('month', created_at)::DATE AS month_start, count(*) FILTER (NOT late) AS frozen_count,
    count(*) FILTER (late) AS late_count, max(loaded_at) FILTER (late) AS last_late_at
FROM (SELECT *, loaded_at::DATE > last_day(created_at) AS late FROM receipts)
WHERE status = 'completed' AND site_id IS NOT NULL AND created_at >= DATE '2020-01-01'
GROUP BY ALL
