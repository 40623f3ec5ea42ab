SELECT 'pallets' AS source_table, site_id, created_at, loaded_at FROM pallets
UNION ALL SELECT 'pallet_lines', site_id, created_at, loaded_at FROM pallet_lines
UNION ALL SELECT 'shipments', site_id, created_at, loaded_at FROM shipments
UNION ALL SELECT 'receipts', site_id, created_at, loaded_at FROM receipts
UNION ALL SELECT 'work_orders', site_id, created_at, loaded_at FROM work_orders
UNION ALL SELECT 'stock_transfers', site_id, created_at, loaded_at FROM stock_transfers
