-- uses: account_growth_by_calendar
SELECT crm_account_id, month_start, measure,
    (sum(total) OVER (series ROWS 11 PRECEDING))::BIGINT AS rolling_12m,
    (sum(total) OVER (series ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING))::BIGINT AS prev_rolling_12m,
    if(prev_rolling_12m = 0, 0, (rolling_12m - prev_rolling_12m) / prev_rolling_12m * 100) AS yoy_pct
FROM account_growth_by_calendar
WINDOW series AS (PARTITION BY crm_account_id, measure ORDER BY month_start)
QUALIFY month_start >= DATE '2021-12-01'
