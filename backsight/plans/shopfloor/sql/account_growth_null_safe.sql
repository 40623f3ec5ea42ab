-- uses: growth_by_run
WITH growth AS (
    SELECT * EXCLUDE (run_no)
    FROM growth_by_run
    WHERE run_no > 0 AND month_start <= updated_at
    QUALIFY run_no = min(run_no) OVER (PARTITION BY crm_account_id, month_start)
        OR month_start = date_trunc('month', updated_at)
),
rolling AS (
    SELECT crm_account_id, month_start, TIMESTAMP '2024-06-14 12:00' AS updated_at,
        {{
            sum_@,
            (sum(sum_@) OVER (account ROWS 11 PRECEDING))::BIGINT AS rolling_12m_@,
            (sum(sum_@) OVER (account ROWS BETWEEN 22 PRECEDING AND 11 PRECEDING))::BIGINT AS prev_year_rolling_12m_@,
            if(prev_year_rolling_12m_@ = 0, 0, (rolling_12m_@ / prev_year_rolling_12m_@ - 1) * 100) AS yoy_@
        }}
    FROM (
        SELECT DISTINCT ON (crm_account_id, month_start) *
        FROM growth WHERE month_start < DATE '2024-06-01' ORDER BY updated_at DESC
    )
    WINDOW account AS (PARTITION BY crm_account_id ORDER BY month_start)
)
SELECT table_name, crm_account_id, month_start,
    {{ sum_@, prev_@, prev_year_@, rolling_12m_@, prev_year_rolling_12m_@, mom_@, yoy_@ }}, updated_at
FROM (
    SELECT 'account_growth' AS table_name, * FROM growth
    UNION ALL BY NAME
    SELECT 'rolling_yoy' AS table_name, * FROM rolling
)
