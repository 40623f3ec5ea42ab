-- uses: opportunity_snapshots, account_rolling_yoy, reported_months
WITH deals AS (
    SELECT account_id AS crm_account_id, (scaffold_date - INTERVAL 1 MONTH)::DATE AS month_start,
        count(*) AS all_deals,
        count(*) FILTER (main_stage = 'Closed Won') AS won,
        count(*) FILTER (main_stage = 'Closed Lost') AS lost,
        min(snapshot.close_date) FILTER (coalesce(main_stage, '') NOT IN ('Closed Won', 'Closed Lost')) AS earliest
    FROM opportunity_snapshots snapshot JOIN opportunity USING (opportunity_id)
    WHERE day(scaffold_date) = 1
    GROUP BY ALL
)
SELECT crm_account_id, month_start, name AS account_name, function_type,
    coalesce(all_deals - won - lost, 0) AS open_deals, coalesce(won, 0) AS won_deals, coalesce(lost, 0) AS lost_deals,
    earliest AS earliest_open_close, {{ rolling_12m_@, yoy_@ }}
FROM (SELECT id AS crm_account_id, * FROM crm_account, reported_months)
LEFT JOIN deals USING (crm_account_id, month_start)
LEFT JOIN account_rolling_yoy USING (crm_account_id, month_start)
WHERE month_start BETWEEN DATE '2023-01-01' AND DATE '2024-05-01'
