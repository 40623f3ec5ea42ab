-- uses: staged_counts
SELECT site_id, month_start, shipments_shipped FROM staged_counts WHERE shipments_shipped > 0
