-- uses: stored_metrics
SELECT table_name, month_start, updated_at, count(*) AS stored_rows, {{ sum(@)::BIGINT AS @ }}
FROM stored_metrics
GROUP BY ALL
