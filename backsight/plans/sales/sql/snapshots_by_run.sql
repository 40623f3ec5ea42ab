-- uses: logged_values_by_run, logged_fields_by_run, current_values, opportunity_details
SELECT run_no, scaffold_date, details.*,
    if('Owner' IN logged, logged_owner, owner) AS owner,
    if('CloseDate' IN logged, logged_close_date, close_date) AS close_date,
    if('Amount' IN logged, logged_amount, amount) AS amount,
    if('ForecastACV__c' IN logged, logged_forecast_acv, forecast_acv) AS forecast_acv,
    if('Forecast_Total_ACV_Backup__c' IN logged, logged_forecast_total_acv_backup, forecast_total_acv_backup)
        AS forecast_total_acv_backup,
    if('StageName' IN logged, logged_main_stage, main_stage) AS main_stage
FROM runs
JOIN reporting_dates ON scaffold_date <= run_at::DATE + 1 AND run_no IN (1, 3)
LEFT JOIN logged_values_by_run USING (run_no, scaffold_date)
LEFT JOIN logged_fields_by_run USING (run_no, opportunity_id)
LEFT JOIN current_values USING (opportunity_id)
LEFT JOIN opportunity_details details USING (opportunity_id)
