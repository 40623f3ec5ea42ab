WITH deals AS (
    SELECT opportunity_id, stage AS current_stage, date_trunc('month', created_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM opportunity
)
SELECT cohort_month, stage, cohort_size, count(DISTINCT opportunity_id) AS reached,
    count(DISTINCT opportunity_id) FILTER (current_stage = 'Closed Won') AS won,
    reached / cohort_size AS reach_rate, won / reached AS win_rate
FROM (
    SELECT deals.*, unnest([current_stage, old_value, new_value]) AS stage
    FROM deals LEFT JOIN (FROM field_history WHERE field = 'StageName') USING (opportunity_id)
)
WHERE stage IS NOT NULL
GROUP BY cohort_month, stage, cohort_size
