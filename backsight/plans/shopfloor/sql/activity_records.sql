SELECT 'pallet' AS record_type, pallet_id AS record_id, site_id, created_at, loaded_at FROM pallets
UNION ALL SELECT 'shipment', shipment_id, site_id, created_at, loaded_at FROM shipments
UNION ALL SELECT 'receipt', receipt_id, site_id, created_at, loaded_at FROM receipts
UNION ALL SELECT 'work_order', work_order_id, site_id, created_at, loaded_at FROM work_orders
UNION ALL SELECT direction || '_transfer', transfer_id, site_id, created_at, loaded_at FROM stock_transfers
