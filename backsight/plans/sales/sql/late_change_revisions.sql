-- uses: reporting_dates
WITH histories AS (
    SELECT scaffold_date, opportunity_id, field,
        list(change ORDER BY createddate, id) AS happened,
        list(change ORDER BY createddate, id) FILTER (loaded_at::DATE <= scaffold_date) AS loaded
    FROM field_history change
    JOIN opportunity USING (opportunity_id)
    JOIN reporting_dates ON scaffold_date >= created_date AND scaffold_date >= createddate::DATE
    WHERE field IN ('StageName', 'Owner', 'CloseDate', 'Amount', 'ForecastACV__c', 'Forecast_Total_ACV_Backup__c')
    GROUP BY scaffold_date, opportunity_id, field
)
SELECT scaffold_date, opportunity_id, field,
    if(loaded IS NULL, happened[1].old_value, loaded[-1].new_value) AS known_value,
    happened[-1].new_value AS revised_value, happened[-1].id AS change_id, happened[-1].loaded_at AS revised_at
FROM histories
WHERE known_value IS DISTINCT FROM revised_value
