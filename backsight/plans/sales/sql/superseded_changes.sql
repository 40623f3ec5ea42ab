-- uses: ties_by_run
SELECT id, opportunity_id, field, createddate, old_value, new_value, superseded FROM ties_by_run WHERE run_no = 3
