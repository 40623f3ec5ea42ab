-- uses: daily_states, reporting_dates
SELECT scaffold_date, s.opportunity_id, owner, close_date, amount, forecast_acv, forecast_total_acv_backup, main_stage
FROM (SELECT opportunity_id, scaffold_date FROM opportunity JOIN reporting_dates ON scaffold_date >= created_date) d
ASOF JOIN daily_states s ON s.opportunity_id = d.opportunity_id AND day <= scaffold_date
