-- uses: reported_months, site_hierarchy
SELECT * FROM reported_months, site_hierarchy
