-- uses: rolling_by_run
SELECT crm_account_id, month_start, {{ sum_@ }} FROM rolling_by_run WHERE run_no = 3
