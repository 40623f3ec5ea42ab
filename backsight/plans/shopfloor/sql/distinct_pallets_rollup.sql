-- uses: activity_events, account_links
-- The true counts that approx_pallets_rollup estimates.
SELECT crm_account_id, year(created_at)::INTEGER AS created_year, count(DISTINCT pallet_id) AS pallets
FROM activity_events JOIN account_links USING (site_id)
WHERE pallet_id IS NOT NULL
GROUP BY CUBE (crm_account_id, created_year)
