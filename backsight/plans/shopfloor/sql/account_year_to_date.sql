-- uses: closed_account_months
WITH running AS (
    SELECT *,
        (sum(activity) OVER (PARTITION BY crm_account_id, date_trunc('quarter', month_start)
            ORDER BY month_start))::BIGINT AS qtd,
        (sum(activity) OVER (PARTITION BY crm_account_id, year(month_start) ORDER BY month_start))::BIGINT AS ytd
    FROM closed_account_months
)
SELECT a.*, b.ytd AS prev_ytd, (a.ytd / nullif(b.ytd, 0) - 1) * 100 AS ytd_pct
FROM running a
LEFT JOIN running b ON b.crm_account_id = a.crm_account_id AND b.month_start = a.month_start - INTERVAL 1 YEAR
