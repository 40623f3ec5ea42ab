-- uses: winners_by_run
SELECT id, opportunity_id, field, createddate, old_value, new_value, tied_rows FROM winners_by_run WHERE run_no = 3
