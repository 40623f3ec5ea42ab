-- uses: feed_rows
-- The values whose quantiles approx_load_delay_quantiles estimates.
SELECT source_table, date_trunc('month', created_at)::DATE AS month_start, count(*) AS row_count,
    count(*) FILTER (loaded_at::DATE > last_day(created_at)) AS missed_close,
    list(date_sub('second', created_at, loaded_at)) AS seconds
FROM feed_rows
WHERE created_at BETWEEN DATE '2020-01-01' AND loaded_at
GROUP BY ALL
