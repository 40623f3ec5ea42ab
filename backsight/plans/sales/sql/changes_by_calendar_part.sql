SELECT year(createddate)::INTEGER AS change_year, day(createddate)::INTEGER AS day_of_month,
    dayofweek(createddate)::INTEGER AS weekday, count(*) AS changes
FROM field_history
GROUP BY ALL
