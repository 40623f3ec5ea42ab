-- uses: site_hierarchy
WITH records(source_table, site_id, created_at, lacks_id, qualifies, is_repeat) AS (
    SELECT 'pallets', site_id, created_at, pallet_id IS NULL,
        pallet_id IN (SELECT pallet_id FROM pallet_lines WHERE kind = 'production'),
        row_number() OVER (PARTITION BY pallet_id, site_id, date_trunc('month', created_at)) > 1
    FROM pallets
    UNION ALL SELECT 'shipments', site_id, created_at, false, shipped, false FROM shipments
    UNION ALL SELECT 'receipts', site_id, created_at, false, status = 'completed', false FROM receipts
    UNION ALL SELECT 'work_orders', site_id, created_at, work_order_id IS NULL, true, false FROM work_orders
    UNION ALL
    SELECT 'stock_transfers', site_id, created_at, transfer_id IS NULL,
        direction = 'inbound' AND transfer_status = 'completed' OR direction = 'outbound' AND status = 1, false
    FROM stock_transfers
)
SELECT source_table,
    CASE
        WHEN created_at IS NULL THEN 'no_time'
        WHEN created_at < DATE '2020-01-01' THEN 'before_start'
        WHEN created_at >= DATE '2024-08-01' THEN 'after_end'
        WHEN site_id IS NULL THEN 'no_site'
        WHEN site_id NOT IN (SELECT site_id FROM site_hierarchy) THEN 'unknown_site'
        WHEN lacks_id THEN 'no_id'
        WHEN qualifies IS NOT TRUE THEN 'not_qualifying'
        WHEN is_repeat THEN 'repeat'
        ELSE 'counted'
    END AS outcome,
    count(*) AS row_count
FROM records
GROUP BY ALL
