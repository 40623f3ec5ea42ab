-- uses: field_version_log, reporting_dates, typed_texts, missing_history_flags, current_values, opportunity_details
WITH intervals AS (
    SELECT opportunity_id, field, new_value, coalesce(valid_from, created_date) AS since,
        lead(valid_from) OVER (PARTITION BY opportunity_id, field ORDER BY valid_from, origin) AS until
    FROM opportunity LEFT JOIN (FROM field_version_log WHERE new_value IS NOT NULL) USING (opportunity_id)
),
holding AS (
    SELECT scaffold_date, opportunity_id,
        map_from_entries(list((coalesce(field, ''), {'text': new_value, 'date': as_date, 'money': as_money}))) AS logged
    FROM intervals
    LEFT JOIN typed_texts ON text = new_value
    JOIN reporting_dates ON scaffold_date >= since AND (scaffold_date < until OR until IS NULL)
    GROUP BY ALL
)
SELECT scaffold_date, details.*,
    if(no_owner, owner, logged['Owner'].text) AS owner,
    if(no_close_date, close_date, logged['CloseDate'].date) AS close_date,
    if(no_amount, amount, logged['Amount'].money) AS amount,
    if(no_forecast_acv, forecast_acv, logged['ForecastACV__c'].money) AS forecast_acv,
    if(no_forecast_total_acv, forecast_total_acv_backup, logged['Forecast_Total_ACV_Backup__c'].money)
        AS forecast_total_acv_backup,
    if(no_stage, main_stage, logged['StageName'].text) AS main_stage
FROM reporting_dates
LEFT JOIN holding USING (scaffold_date)
LEFT JOIN missing_history_flags USING (opportunity_id)
LEFT JOIN current_values USING (opportunity_id)
LEFT JOIN opportunity_details details USING (opportunity_id)
