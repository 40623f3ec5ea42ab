-- uses: feed_rows
WITH pointers(source_table, source_column, missing_id, target) AS (
    SELECT 'field_history', 'opportunity_id', opportunity_id, 'opportunity' FROM field_history
    UNION ALL SELECT 'opportunity', 'account_id', account_id, 'account' FROM opportunity
    UNION ALL SELECT 'opportunity', 'opportunity_owner', opportunity_owner, 'user' FROM opportunity
    UNION ALL SELECT 'crm_mapping', 'crm_account_id', crm_account_id, 'account' FROM crm_mapping
    UNION ALL SELECT 'crm_mapping', 'site_id', site_id, 'site' FROM crm_mapping
    UNION ALL SELECT 'org_units', 'parent_id', parent_id, 'unit' FROM org_units
    UNION ALL SELECT 'pallet_lines', 'pallet_id', pallet_id, 'pallet' FROM pallet_lines
    UNION ALL SELECT source_table, 'site_id', site_id, 'site' FROM feed_rows
),
ids(target, missing_id) AS (
    SELECT 'opportunity', opportunity_id FROM opportunity
    UNION ALL SELECT 'account', id FROM crm_account
    UNION ALL SELECT 'user', id FROM crm_user
    UNION ALL SELECT 'unit', unit_id FROM org_units
    UNION ALL SELECT 'site', unit_id FROM org_units WHERE kind = 'site'
    UNION ALL SELECT 'pallet', pallet_id FROM pallets
)
SELECT source_table, source_column, missing_id, count(*) AS row_count
FROM pointers ANTI JOIN ids USING (target, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
