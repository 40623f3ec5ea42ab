-- uses: typed_texts
SELECT opportunity_id,
    last(new_value ORDER BY createddate, id) FILTER (field = 'StageName') AS main_stage,
    last(new_value ORDER BY createddate, id) FILTER (field = 'Owner') AS owner,
    last(as_date ORDER BY createddate, id) FILTER (field = 'CloseDate') AS close_date,
    last(as_money ORDER BY createddate, id) FILTER (field = 'Amount') AS amount,
    last(as_money ORDER BY createddate, id) FILTER (field = 'ForecastACV__c') AS forecast_acv,
    last(as_money ORDER BY createddate, id) FILTER (field = 'Forecast_Total_ACV_Backup__c')
        AS forecast_total_acv_backup,
    count(*) AS changes, max(createddate) AS last_changed_at
FROM field_history LEFT JOIN typed_texts ON text = new_value
WHERE field IN ('StageName', 'Owner', 'CloseDate', 'Amount', 'ForecastACV__c', 'Forecast_Total_ACV_Backup__c')
GROUP BY ALL
