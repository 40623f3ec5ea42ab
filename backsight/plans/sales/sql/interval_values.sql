-- uses: field_validity_intervals, missing_history_flags, current_values, typed_texts
SELECT opportunity_id, field, origin, valid_from, valid_to,
    if(no_stage, main_stage, if(field = 'StageName', new_value, NULL)) AS main_stage,
    if(no_owner, owner, if(field = 'Owner', new_value, NULL)) AS owner,
    if(no_close_date, close_date, if(field = 'CloseDate', as_date, NULL)) AS close_date,
    if(no_amount, amount, if(field = 'Amount', as_money, NULL)) AS amount,
    if(no_forecast_acv, forecast_acv, if(field = 'ForecastACV__c', as_money, NULL)) AS forecast_acv,
    if(no_forecast_total_acv, forecast_total_acv_backup, if(field = 'Forecast_Total_ACV_Backup__c', as_money, NULL))
        AS forecast_total_acv_backup
FROM field_validity_intervals
JOIN missing_history_flags USING (opportunity_id)
JOIN current_values USING (opportunity_id)
LEFT JOIN typed_texts ON text = new_value
