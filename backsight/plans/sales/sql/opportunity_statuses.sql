SELECT opportunity_id,
    CASE stage WHEN 'Closed Won' THEN 'won' WHEN 'Closed Lost' THEN 'lost'
        ELSE if(close_date < DATE '2024-06-14', 'overdue', 'open')
    END AS status
FROM opportunity
