-- uses: account_growth_refresh, account_period_growth
WITH growth_rows AS (
    (
        SELECT DISTINCT ON (run_no, crm_account_id, month_start) run_no, run_at, versions.*
        FROM account_growth_refresh versions JOIN runs ON updated_at <= run_at
        ORDER BY updated_at DESC
    )
    UNION ALL
    SELECT 0, updated_at, * FROM account_period_growth
)
SELECT run_no, crm_account_id, month_start,
    {{
        sum_@,
        (sum(sum_@) OVER (account ROWS 11 PRECEDING))::BIGINT AS rolling_12m_@,
        (sum(sum_@) OVER (account ROWS BETWEEN 22 PRECEDING AND 11 PRECEDING))::BIGINT AS prev_year_rolling_12m_@,
        if(prev_year_rolling_12m_@ = 0, 0, (rolling_12m_@ - prev_year_rolling_12m_@) / prev_year_rolling_12m_@ * 100)
            AS yoy_@
    }},
    run_at AS updated_at
FROM growth_rows
WHERE month_start < date_trunc('month', run_at)
WINDOW account AS (PARTITION BY run_no, crm_account_id ORDER BY month_start)
