-- uses: closed_site_months, account_links
SELECT crm_account_id, site_id, month_start, unnest([{{ '@' }}]) AS measure, unnest([{{ @ }}]) AS records
FROM closed_site_months JOIN account_links USING (site_id)
