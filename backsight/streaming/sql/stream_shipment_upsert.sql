SELECT DISTINCT ON (shipment_id) *, count(*) OVER (PARTITION BY shipment_id) AS deliveries
FROM shipments
WHERE shipment_id IS NOT NULL
ORDER BY loaded_at DESC, shipped DESC NULLS LAST, created_at DESC NULLS LAST, site_id DESC NULLS LAST,
    notes DESC NULLS LAST
