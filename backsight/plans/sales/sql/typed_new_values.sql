-- uses: typed_texts
SELECT id, field, new_value,
    if(field = 'CloseDate', as_date, NULL) AS close_date,
    if(field = 'Amount', as_money, NULL) AS amount,
    if(field = 'ForecastACV__c', as_money, NULL) AS forecast_acv,
    if(field = 'Forecast_Total_ACV_Backup__c', as_money, NULL) AS forecast_total_acv_backup
FROM field_history LEFT JOIN typed_texts ON text = new_value
WHERE field IN ('CloseDate', 'Amount', 'ForecastACV__c', 'Forecast_Total_ACV_Backup__c')
