-- uses: staged_counts
SELECT site_id, month_start, receipts_received FROM staged_counts WHERE receipts_received > 0
