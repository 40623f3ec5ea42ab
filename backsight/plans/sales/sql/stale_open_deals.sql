FROM (
    SELECT opportunity_id, stage, greatest(created_date, max(createddate)::DATE) AS last_touched,
        (DATE '2024-06-14' - last_touched)::INTEGER AS idle_days, idle_days >= 60 AS idle,
        (close_date < DATE '2024-06-14') IS TRUE AS overdue, active IS NOT TRUE AS ownerless
    FROM opportunity
    LEFT JOIN field_history USING (opportunity_id)
    LEFT JOIN crm_user u ON u.id = opportunity_owner
    WHERE coalesce(stage, '') NOT IN ('Closed Won', 'Closed Lost')
    GROUP BY opportunity_id, stage, created_date, close_date, active
)
WHERE idle OR overdue OR ownerless
