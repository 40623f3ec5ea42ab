-- uses: reporting_dates
-- The true counts that approx_edited_deals_rolling estimates.
SELECT scaffold_date, field, count(*) AS changes, count(DISTINCT opportunity_id) AS opportunities
FROM reporting_dates JOIN field_history ON createddate::DATE BETWEEN scaffold_date - 89 AND scaffold_date
GROUP BY ALL
