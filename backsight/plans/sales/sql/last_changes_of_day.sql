-- uses: daily_changes_by_run
SELECT opportunity_id, field, day::TIMESTAMP AS valid_from, new_value, old_value
FROM daily_changes_by_run WHERE run_no = 3
