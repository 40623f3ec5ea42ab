SELECT opportunity_id,
    count(*) FILTER (field = 'StageName') = 0 AS no_stage,
    count(*) FILTER (field = 'Owner') = 0 AS no_owner,
    count(*) FILTER (field = 'CloseDate') = 0 AS no_close_date,
    count(*) FILTER (field = 'Amount') = 0 AS no_amount,
    count(*) FILTER (field = 'ForecastACV__c') = 0 AS no_forecast_acv,
    count(*) FILTER (field = 'Forecast_Total_ACV_Backup__c') = 0 AS no_forecast_total_acv
FROM opportunity LEFT JOIN field_history USING (opportunity_id)
GROUP BY ALL
