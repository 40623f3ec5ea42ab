-- What win_probability_model learns and is tested on.
SELECT opportunity_id,
    CASE WHEN won IS NULL OR close_date IS NULL THEN 'score' WHEN close_date < DATE '2024-01-01' THEN 'train'
        ELSE 'test' END
        AS data_split,
    won
FROM (SELECT *, CASE stage WHEN 'Closed Won' THEN true WHEN 'Closed Lost' THEN false END AS won FROM opportunity)
