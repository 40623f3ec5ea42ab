WITH deals AS (
    SELECT opportunity_id, stage, created_date, close_date,
        CASE
            WHEN min(createddate)::DATE <= close_date
                THEN last(new_value ORDER BY createddate, h.id) FILTER (createddate::DATE <= close_date)
            WHEN count(h.id) > 0 THEN first(old_value ORDER BY createddate, h.id)
            ELSE name
        END AS owner
    FROM opportunity
    LEFT JOIN crm_user u ON u.id = opportunity_owner
    LEFT JOIN (FROM field_history WHERE field = 'Owner') h USING (opportunity_id)
    WHERE stage IN ('Closed Won', 'Closed Lost') AND close_date IS NOT NULL
    GROUP BY opportunity_id, stage, created_date, close_date, name
)
SELECT owner, date_trunc('quarter', close_date)::DATE AS quarter_start, count(*) AS closed_deals,
    count(*) FILTER (stage = 'Closed Won') AS won_deals, won_deals / closed_deals AS win_rate,
    median(close_date - created_date) AS median_days
FROM deals
GROUP BY owner, quarter_start
