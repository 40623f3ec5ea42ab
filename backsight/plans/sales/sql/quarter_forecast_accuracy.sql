-- uses: daily_states
SELECT quarter_start, opportunity_currency,
    CASE
        WHEN ended.main_stage = 'Closed Won' THEN 'won'
        WHEN ended.main_stage = 'Closed Lost' THEN 'lost'
        WHEN ended.close_date >= quarter_start + INTERVAL 3 MONTH THEN 'slipped'
        ELSE 'overdue'
    END AS outcome,
    count(*) AS deals,
    sum(coalesce(seen.forecast_acv, 0))::DECIMAL(28, 2) AS called_acv,
    sum(coalesce(ended.forecast_acv, 0))::DECIMAL(28, 2) AS final_acv
FROM (
    SELECT *, unnest(generate_series(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM opportunity
) o
ASOF JOIN daily_states seen ON seen.opportunity_id = o.opportunity_id AND seen.day <= quarter_start + 14
ASOF JOIN daily_states ended ON ended.opportunity_id = o.opportunity_id AND ended.day < quarter_start + INTERVAL 3 MONTH
WHERE date_trunc('quarter', seen.close_date) = quarter_start
    AND coalesce(seen.main_stage, '') NOT IN ('Closed Won', 'Closed Lost')
GROUP BY ALL
