-- uses: account_links
SELECT opportunity_id, account_id, close_date,
    count(*) FILTER (close_date - created_at::DATE BETWEEN 1 AND 90) AS shipped_before,
    count(*) FILTER (created_at::DATE - close_date BETWEEN 0 AND 89) AS shipped_after,
    if(close_date + 90 <= DATE '2024-06-14', (shipped_after / nullif(shipped_before, 0) - 1) * 100, NULL) AS change_pct
FROM opportunity
LEFT JOIN (FROM shipments JOIN account_links USING (site_id) WHERE shipped) ON crm_account_id = account_id
WHERE stage = 'Closed Won' AND close_date IS NOT NULL
GROUP BY opportunity_id, account_id, close_date
