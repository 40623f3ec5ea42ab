-- uses: staged_counts, site_hierarchy
SELECT * EXCLUDE (finished_good_pallets_produced)
FROM staged_counts SEMI JOIN site_hierarchy USING (site_id)
WHERE shipments_shipped + receipts_received + work_orders_created + ist_count + ost_count > 0
