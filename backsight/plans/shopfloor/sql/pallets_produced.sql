-- uses: staged_counts
SELECT site_id, month_start, finished_good_pallets_produced FROM staged_counts WHERE finished_good_pallets_produced > 0
