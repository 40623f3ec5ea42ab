-- uses: feed_rows, runs
SELECT feed AS source_table, count(loaded_at) AS row_count, max(loaded_at) AS last_loaded_at, run_at AS updated_at,
    date_sub('second', last_loaded_at, run_at) AS age_seconds
FROM (
    SELECT *, unnest(['pallets', 'pallet_lines', 'shipments', 'receipts', 'work_orders', 'stock_transfers']) AS feed
    FROM runs
)
LEFT JOIN feed_rows ON source_table = feed AND loaded_at <= sees_until
GROUP BY feed, run_at
