-- uses: staged_counts
SELECT site_id, month_start, ost_count FROM staged_counts WHERE ost_count > 0
