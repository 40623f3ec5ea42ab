-- uses: site_monthly_metrics
SELECT month_start,
    CASE grouping(company_id, account_id) WHEN 0 THEN 'account' WHEN 1 THEN 'company' ELSE 'all' END AS rollup_level,
    company_id, account_id, count(*) AS sites, count(*) FILTER (greatest({{ @ }}) > 0) AS active_sites,
    {{ sum(@)::BIGINT AS @ }}
FROM site_monthly_metrics
GROUP BY month_start, ROLLUP (company_id, account_id)
