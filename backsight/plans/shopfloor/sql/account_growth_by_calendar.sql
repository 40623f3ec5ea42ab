-- uses: account_site_measures
SELECT *, lag(total, 1) OVER series AS prev_total, lag(total, 12) OVER series AS prev_year_total,
    (total / nullif(prev_total, 0) - 1) * 100 AS mom_pct, (total / nullif(prev_year_total, 0) - 1) * 100 AS yoy_pct
FROM (SELECT crm_account_id, month_start, measure, sum(records)::BIGINT AS total
    FROM account_site_measures GROUP BY ALL)
WINDOW series AS (PARTITION BY crm_account_id, measure ORDER BY month_start)
