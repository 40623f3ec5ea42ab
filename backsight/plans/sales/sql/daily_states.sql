-- uses: current_values, typed_texts
-- Each opportunity's values at the end of its creation day and of every later day with a change.
WITH days AS (
    SELECT opportunity_id, created_date AS day FROM opportunity
    UNION
    SELECT opportunity_id, greatest(createddate::DATE, created_date)
    FROM field_history JOIN opportunity USING (opportunity_id)
),
texts AS (
    SELECT opportunity_id, day, field,
        CASE WHEN min(createddate)::DATE <= day
            THEN last(new_value ORDER BY createddate, id) FILTER (createddate::DATE <= day)
            ELSE first(old_value ORDER BY createddate, id)
        END AS text
    FROM days JOIN field_history USING (opportunity_id)
    GROUP BY opportunity_id, day, field
),
fields AS (
    SELECT opportunity_id, day, map_from_entries(list((field, struct_pack(text, as_money, as_date)))) AS logged
    FROM texts LEFT JOIN typed_texts USING (text)
    GROUP BY ALL
)
SELECT opportunity_id, day,
    if('StageName' IN logged, logged['StageName'].text, main_stage) AS main_stage,
    if('Owner' IN logged, logged['Owner'].text, owner) AS owner,
    if('CloseDate' IN logged, logged['CloseDate'].as_date, close_date) AS close_date,
    if('Amount' IN logged, logged['Amount'].as_money, amount) AS amount,
    if('ForecastACV__c' IN logged, logged['ForecastACV__c'].as_money, forecast_acv) AS forecast_acv,
    if('Forecast_Total_ACV_Backup__c' IN logged, logged['Forecast_Total_ACV_Backup__c'].as_money,
        forecast_total_acv_backup)
        AS forecast_total_acv_backup
FROM days JOIN current_values USING (opportunity_id) LEFT JOIN fields USING (opportunity_id, day)
