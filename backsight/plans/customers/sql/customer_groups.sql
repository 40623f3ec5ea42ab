-- uses: site_hierarchy, account_links
WITH RECURSIVE memberships AS (
    SELECT site_id, unnest(['account ' || account_id, 'company ' || company_id, 'crm ' || crm_account_id]) AS shared
    FROM site_hierarchy LEFT JOIN account_links USING (site_id)
),
reachable(site_id, other) AS (
    SELECT site_id, site_id FROM site_hierarchy
    UNION
    SELECT reachable.site_id, b.site_id
    FROM reachable JOIN memberships a ON a.site_id = other JOIN memberships b USING (shared)
)
SELECT site_id, min(other) AS group_id, count(*) AS group_sites FROM reachable GROUP BY ALL
