-- uses: daily_states
SELECT opportunity_id, day AS valid_from, lead(day) OVER (PARTITION BY opportunity_id ORDER BY day) AS valid_to,
    * EXCLUDE (opportunity_id, day, state)
FROM (
    SELECT *, struct_pack(main_stage, owner, close_date, amount, forecast_acv, forecast_total_acv_backup) AS state
    FROM daily_states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY opportunity_id ORDER BY day)
)
