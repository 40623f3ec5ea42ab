-- uses: rolling_by_run
SELECT * EXCLUDE (run_no)
FROM rolling_by_run
WHERE run_no > 0
QUALIFY run_no = max(run_no) OVER (PARTITION BY crm_account_id, month_start) OR crm_account_id IS NULL
