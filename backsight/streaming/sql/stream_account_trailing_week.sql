-- uses: account_links
SELECT crm_account_id, created_at::DATE - days_back::INTEGER AS window_start, window_start + 6 AS window_end,
    count(*) AS shipments_shipped
FROM shipments JOIN account_links USING (site_id), range(7) AS days(days_back)
WHERE shipped AND created_at >= DATE '2020-01-01'
GROUP BY crm_account_id, window_start
