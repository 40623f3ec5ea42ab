-- uses: site_totals_by_run
SELECT site_id, crm_account_id, month_start, {{ sum_@ }} FROM site_totals_by_run WHERE run_no = 0
