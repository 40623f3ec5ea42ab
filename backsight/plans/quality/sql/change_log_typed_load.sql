-- uses: typed_texts
SELECT id, opportunity_id, field, createddate,
    if(is_money, a.as_money, NULL) AS old_money, if(is_money, b.as_money, NULL) AS new_money,
    if(is_date, a.as_date, NULL) AS old_date, if(is_date, b.as_date, NULL) AS new_date,
    CASE
        WHEN created_date IS NULL THEN 'unknown_opportunity'
        WHEN new_value IS NOT NULL AND (is_money AND new_money IS NULL OR is_date AND new_date IS NULL)
            THEN 'bad_new_value'
        WHEN old_value IS NOT NULL AND (is_money AND old_money IS NULL OR is_date AND old_date IS NULL)
            THEN 'bad_old_value'
        WHEN createddate < created_date THEN 'before_creation'
    END AS problem
FROM (
    SELECT *, field IN ('Amount', 'ForecastACV__c', 'Forecast_Total_ACV_Backup__c') AS is_money,
        field = 'CloseDate' AS is_date
    FROM field_history
)
LEFT JOIN opportunity USING (opportunity_id)
LEFT JOIN typed_texts a ON a.text = old_value
LEFT JOIN typed_texts b ON b.text = new_value
