-- uses: closed_site_months, account_links
SELECT opportunity_id, account_id, existing_acv, count(DISTINCT site_id) AS sites,
    sum(if(month_start BETWEEN DATE '2024-03-01' AND DATE '2024-05-01', activity, 0))::BIGINT AS recent_activity,
    sum(if(month_start BETWEEN DATE '2023-03-01' AND DATE '2023-05-01', activity, 0))::BIGINT AS prior_activity,
    CASE
        WHEN sites = 0 THEN 'no_sites'
        WHEN recent_activity = 0 THEN 'inactive'
        WHEN recent_activity < prior_activity THEN 'declining'
        ELSE 'steady'
    END AS risk
FROM opportunity LEFT JOIN (FROM closed_site_months JOIN account_links USING (site_id)) ON crm_account_id = account_id
WHERE deal_type = 'Renewal' AND coalesce(stage, '') NOT IN ('Closed Won', 'Closed Lost')
GROUP BY opportunity_id, account_id, existing_acv
