-- uses: account_growth_refresh
SELECT *, count(*) OVER versions - 1 AS archived_versions
FROM account_growth_refresh
WINDOW versions AS (PARTITION BY crm_account_id, month_start)
QUALIFY updated_at = max(updated_at) OVER versions
