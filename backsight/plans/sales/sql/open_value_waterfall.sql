-- uses: daily_states
WITH deals AS (
    SELECT month_start, opportunity_currency, e.main_stage,
        coalesce(s.amount, 0) AS start_amount, coalesce(e.amount, 0) AS end_amount,
        s.day IS NOT NULL AND coalesce(s.main_stage, '') NOT IN ('Closed Won', 'Closed Lost') AS was_open,
        e.day IS NOT NULL AND coalesce(e.main_stage, '') NOT IN ('Closed Won', 'Closed Lost') AS is_open
    FROM (
        SELECT *, unnest(generate_series(DATE '2023-01-01', DATE '2024-05-01', INTERVAL 1 MONTH))::DATE AS month_start
        FROM opportunity
    ) o
    ASOF LEFT JOIN daily_states s ON s.opportunity_id = o.opportunity_id AND s.day < month_start
    ASOF LEFT JOIN daily_states e ON e.opportunity_id = o.opportunity_id AND e.day <= last_day(month_start)
)
SELECT month_start, opportunity_currency,
    sum(if(was_open, start_amount, 0))::DECIMAL(28, 2) AS opening,
    sum(if(is_open AND NOT was_open, end_amount, 0))::DECIMAL(28, 2) AS added,
    (sum(if(is_open AND was_open, end_amount, 0)) - sum(if(is_open AND was_open, start_amount, 0)))::DECIMAL(28, 2)
        AS resized,
    sum(if(was_open AND main_stage = 'Closed Won', start_amount, 0))::DECIMAL(28, 2) AS won,
    sum(if(was_open AND main_stage = 'Closed Lost', start_amount, 0))::DECIMAL(28, 2) AS lost,
    sum(if(is_open, end_amount, 0))::DECIMAL(28, 2) AS closing
FROM deals
GROUP BY ALL
