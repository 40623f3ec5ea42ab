-- uses: intervals_by_run, reporting_dates, typed_texts
SELECT run_no, scaffold_date, opportunity_id,
    max(new_value) FILTER (field = 'StageName') AS logged_main_stage,
    max(new_value) FILTER (field = 'Owner') AS logged_owner,
    max(as_date) FILTER (field = 'CloseDate') AS logged_close_date,
    max(as_money) FILTER (field = 'Amount') AS logged_amount,
    max(as_money) FILTER (field = 'ForecastACV__c') AS logged_forecast_acv,
    max(as_money) FILTER (field = 'Forecast_Total_ACV_Backup__c') AS logged_forecast_total_acv_backup
FROM intervals_by_run
JOIN runs USING (run_no)
LEFT JOIN typed_texts ON text = new_value
JOIN reporting_dates ON scaffold_date BETWEEN valid_from AND valid_to AND scaffold_date <= run_at::DATE + 1
GROUP BY ALL
