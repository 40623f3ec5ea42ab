-- What days_to_close_model learns and is tested on.
SELECT opportunity_id,
    CASE WHEN days IS NULL THEN 'score' WHEN close_date < DATE '2024-01-01' THEN 'train' ELSE 'test' END AS data_split,
    days::INTEGER AS actual_days
FROM (
    SELECT *,
        if(stage IN ('Closed Won', 'Closed Lost') AND close_date >= created_date, close_date - created_date, NULL)
            AS days
    FROM opportunity
)
