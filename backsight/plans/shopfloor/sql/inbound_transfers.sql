-- uses: staged_counts
SELECT site_id, month_start, ist_count FROM staged_counts WHERE ist_count > 0
