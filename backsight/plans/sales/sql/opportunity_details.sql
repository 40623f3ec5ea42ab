SELECT function_type, opportunity_id, opportunity_name, opportunity_currency,
    created_date AS opportunity_created_date, opportunity_record_type, seller.name AS opportunity_owner_name,
    role AS opportunity_owner_role, active AS opportunity_owner_active, deal_type AS opportunity_deal_type,
    revenue_type, existing_acv
FROM opportunity
LEFT JOIN crm_user seller ON seller.id = opportunity_owner
LEFT JOIN crm_account customer ON customer.id = account_id
