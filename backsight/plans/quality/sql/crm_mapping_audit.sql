-- uses: site_hierarchy
WITH sites AS (
    SELECT s.site_id, count(m.site_id) AS mapping_rows, count(DISTINCT crm_account_id) AS accounts,
        count(DISTINCT crm_account_id) FILTER (id IS NULL) AS unknown_accounts
    FROM site_hierarchy s LEFT JOIN crm_mapping m USING (site_id) LEFT JOIN crm_account ON id = crm_account_id
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN accounts = 0 THEN 'unmapped'
        WHEN accounts > 1 THEN 'several_accounts'
        WHEN mapping_rows > 1 THEN 'extra_rows'
        WHEN unknown_accounts > 0 THEN 'unknown_account'
        ELSE 'ok'
    END AS verdict,
    (SELECT count(*) FROM shipments s WHERE s.site_id = sites.site_id AND shipped AND created_at >= DATE '2020-01-01')
        AS shipments_shipped
FROM sites
