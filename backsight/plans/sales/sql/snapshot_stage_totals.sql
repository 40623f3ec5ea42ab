-- uses: opportunity_snapshots
SELECT scaffold_date, function_type, opportunity_currency, main_stage, count(*) AS opportunities,
    sum(amount)::DECIMAL(28, 2) AS total_amount, sum(forecast_acv)::DECIMAL(28, 2) AS total_forecast_acv
FROM opportunity_snapshots
WHERE opportunity_id IS NOT NULL
GROUP BY ALL
