-- uses: growth_by_run
SELECT * EXCLUDE (run_no)
FROM growth_by_run
WHERE run_no > 0 AND month_start <= updated_at
QUALIFY run_no = min(run_no) OVER (PARTITION BY crm_account_id, month_start)
    OR month_start = date_trunc('month', updated_at)
    OR crm_account_id IS NULL
