-- uses: closed_site_months, account_links
SELECT crm_account_id, month_start, sum(activity)::BIGINT AS activity
FROM closed_site_months JOIN account_links USING (site_id)
GROUP BY ALL
