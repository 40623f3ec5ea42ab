-- uses: growth_by_run
SELECT crm_account_id, month_start, {{ sum_@, prev_@, prev_year_@ }} FROM growth_by_run WHERE run_no = 0
