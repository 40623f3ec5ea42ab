SELECT day::DATE AS scaffold_date
FROM generate_series(DATE '2023-01-01', DATE '2024-06-15', INTERVAL 1 DAY) AS days(day)
