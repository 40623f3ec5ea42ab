WITH wins AS (
    SELECT function_type, opportunity_currency, date_trunc('month', close_date) AS won_month, forecast_acv
    FROM opportunity LEFT JOIN crm_account ON id = account_id
    WHERE stage = 'Closed Won' AND close_date BETWEEN DATE '2020-01-01' AND DATE '2024-05-31'
),
totals AS (
    SELECT function_type, opportunity_currency, month::DATE AS month_start,
        count(*) FILTER (won_month = month) AS won_deals,
        coalesce(sum(forecast_acv) FILTER (won_month = month), 0)::DECIMAL(28, 2) AS won_acv
    FROM wins, generate_series(DATE '2020-01-01', DATE '2024-05-01', INTERVAL 1 MONTH) AS months(month)
    GROUP BY ALL
)
SELECT *,
    (sum(won_acv) OVER (series ROWS 11 PRECEDING))::DECIMAL(28, 2) AS rolling_12m_acv,
    (won_acv / nullif(lag(won_acv, 1) OVER series, 0) - 1) * 100 AS mom_pct,
    (won_acv / nullif(lag(won_acv, 12) OVER series, 0) - 1) * 100 AS yoy_pct
FROM totals
WINDOW series AS (PARTITION BY function_type, opportunity_currency ORDER BY month_start)
