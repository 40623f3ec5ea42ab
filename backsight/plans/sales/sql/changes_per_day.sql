-- uses: reporting_days
SELECT scaffold_date, count(id) AS changes
FROM reporting_days LEFT JOIN field_history ON createddate::DATE = scaffold_date
GROUP BY ALL
