-- uses: current_values, typed_texts
SELECT opportunity_id, field, id AS change_id, new_value AS logged_value, current_value
FROM (SELECT DISTINCT ON (opportunity_id, field) * FROM field_history ORDER BY createddate DESC, id DESC)
JOIN (
    SELECT opportunity_id,
        unnest(['StageName', 'Owner', 'CloseDate', 'Amount', 'ForecastACV__c', 'Forecast_Total_ACV_Backup__c'])
            AS field,
        unnest([
            main_stage, owner, close_date::VARCHAR, amount::VARCHAR, forecast_acv::VARCHAR,
            forecast_total_acv_backup::VARCHAR
        ]) AS current_value
    FROM current_values
) USING (opportunity_id, field)
LEFT JOIN typed_texts ON text = new_value
WHERE current_value IS DISTINCT FROM
    CASE WHEN field IN ('StageName', 'Owner') THEN text WHEN field = 'CloseDate' THEN as_date::VARCHAR
        ELSE as_money::VARCHAR END
