-- uses: completed_transfers
-- Every row that counts, with the time from which it does. Only pallets have a pallet_id.
SELECT *, date_trunc('month', created_at)::DATE AS month_start
FROM (
    SELECT 'finished_good_pallets_produced' AS measure, p.site_id, p.created_at,
        greatest(p.loaded_at, line.loaded_at) AS known_at, pallet_id
    FROM pallets p JOIN pallet_lines line USING (pallet_id)
    WHERE kind = 'production'
    UNION ALL
    SELECT 'shipments_shipped', site_id, created_at, loaded_at, NULL FROM shipments WHERE shipped
    UNION ALL
    SELECT 'receipts_received', site_id, created_at, loaded_at, NULL FROM receipts WHERE status = 'completed'
    UNION ALL
    SELECT 'work_orders_created', site_id, created_at, loaded_at, NULL FROM work_orders WHERE work_order_id IS NOT NULL
    UNION ALL
    SELECT if(direction = 'inbound', 'ist_count', 'ost_count'), site_id, created_at, loaded_at, NULL
    FROM completed_transfers
)
WHERE created_at >= DATE '2020-01-01'
