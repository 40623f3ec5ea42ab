-- uses: account_site_measures
SELECT crm_account_id, measure,
    min(month_start) FILTER (records > 0) AS first_month, max(month_start) FILTER (records > 0) AS last_month,
    count(DISTINCT month_start) FILTER (records > 0) AS used_months,
    count(DISTINCT site_id) FILTER (records > 0) AS using_sites,
    CASE WHEN last_month IS NULL THEN 'never' WHEN last_month >= DATE '2024-03-01' THEN 'active'
        ELSE 'lapsed' END AS adoption
FROM account_site_measures
GROUP BY crm_account_id, measure
