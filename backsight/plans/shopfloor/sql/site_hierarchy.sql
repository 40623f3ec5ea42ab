SELECT site.name AS site_name, account.name AS account_name, company.name AS company_name,
    company.unit_id AS company_id, account.unit_id AS account_id, site.unit_id AS site_id
FROM org_units site
LEFT JOIN org_units account ON account.unit_id = site.parent_id AND account.kind = 'account'
LEFT JOIN org_units company ON company.unit_id = account.parent_id AND company.kind = 'company'
WHERE site.kind = 'site'
