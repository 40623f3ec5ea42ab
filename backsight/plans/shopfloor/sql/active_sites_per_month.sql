-- uses: reported_months, staged_counts, site_hierarchy
SELECT month_start, count(site_id) AS active_sites
FROM reported_months LEFT JOIN (FROM staged_counts SEMI JOIN site_hierarchy USING (site_id)) USING (month_start)
GROUP BY ALL
