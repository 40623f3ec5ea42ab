SELECT unnest(generate_series(DATE '2020-01-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE AS month_start
