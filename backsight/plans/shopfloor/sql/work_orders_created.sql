-- uses: staged_counts
SELECT site_id, month_start, work_orders_created FROM staged_counts WHERE work_orders_created > 0
