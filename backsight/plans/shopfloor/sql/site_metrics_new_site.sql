-- uses: site_metrics_by_run
WITH undone AS (
    SELECT run_no, unit_id,
        min(loaded_at) FILTER (change_type = 'added') > min(sees_until) AS absent,
        list(old_parent_id ORDER BY loaded_at, change_id) FILTER (change_type = 'moved' AND loaded_at > sees_until)
            AS old_parents
    FROM org_unit_changes, runs
    GROUP BY run_no, unit_id
),
units AS (
    SELECT run_no, unit_id, kind, name, if(old_parents IS NULL, parent_id, old_parents[1]) AS parent_id
    FROM (FROM org_units, runs) LEFT JOIN undone USING (run_no, unit_id)
    WHERE absent IS NOT TRUE
)
SELECT month_start, site.name AS site_name, account.name AS account_name, company.name AS company_name,
    company.unit_id AS company_id, account.unit_id AS account_id, site_id, {{ @ }}, updated_at
FROM site_metrics_by_run counted
JOIN units site ON site.run_no = counted.run_no AND site.unit_id = site_id
LEFT JOIN units account ON account.run_no = site.run_no AND account.unit_id = site.parent_id AND account.kind = 'account'
LEFT JOIN units company
    ON company.run_no = site.run_no AND company.unit_id = account.parent_id AND company.kind = 'company'
QUALIFY site.run_no = min(site.run_no) OVER (PARTITION BY site_id, month_start)
    OR month_start = date_trunc('month', updated_at)
