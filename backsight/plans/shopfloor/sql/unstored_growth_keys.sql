-- uses: account_period_growth
SELECT crm_account_id, month_start
FROM account_period_growth
LEFT JOIN (FROM growth_by_run WHERE run_no = 1 AND month_start <= updated_at) stored USING (crm_account_id, month_start)
WHERE stored.updated_at IS NULL
