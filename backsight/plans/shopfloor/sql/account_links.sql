SELECT DISTINCT site_id, crm_account_id FROM crm_mapping WHERE crm_account_id IS NOT NULL
