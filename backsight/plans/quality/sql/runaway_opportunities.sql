SELECT *, (sum(changes_estimate) OVER (PARTITION BY month_start))::BIGINT AS month_changes
FROM (
    SELECT date_trunc('month', createddate)::DATE AS month_start, opportunity_id, count(*) AS changes_estimate
    FROM field_history
    GROUP BY ALL
)
QUALIFY changes_estimate * 100 >= month_changes
