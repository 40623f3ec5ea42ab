-- uses: closed_site_months
-- What site_usage_segments clusters.
SELECT site_id, activity,
    finished_good_pallets_produced / activity AS pallet_share, shipments_shipped / activity AS shipment_share,
    receipts_received / activity AS receipt_share, work_orders_created / activity AS work_order_share,
    ist_count / activity AS ist_share, ost_count / activity AS ost_share
FROM (
    SELECT site_id, sum(activity)::BIGINT AS activity, {{ sum(@) AS @ }}
    FROM closed_site_months
    WHERE month_start >= DATE '2023-06-01'
    GROUP BY site_id
)
WHERE activity >= 12
