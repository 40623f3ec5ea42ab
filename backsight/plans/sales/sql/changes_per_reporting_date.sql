-- uses: reporting_dates
SELECT scaffold_date, count(id) - lag(count(id), 1, 0) OVER (ORDER BY scaffold_date) AS changes
FROM reporting_dates LEFT JOIN field_history ON createddate::DATE <= scaffold_date
GROUP BY scaffold_date
