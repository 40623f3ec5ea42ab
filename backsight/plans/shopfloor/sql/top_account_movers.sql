-- uses: closed_account_months
WITH moves AS (
    SELECT *, lag(activity) OVER (PARTITION BY crm_account_id ORDER BY month_start) AS prev_activity,
        activity - prev_activity AS delta
    FROM closed_account_months
)
SELECT month_start, if(delta > 0, 'up', 'down') AS trend,
    (row_number() OVER (PARTITION BY month_start, trend ORDER BY abs(delta) DESC, crm_account_id))::INTEGER
        AS mover_rank,
    crm_account_id, activity, prev_activity, delta
FROM moves
WHERE delta <> 0
QUALIFY mover_rank <= 10
