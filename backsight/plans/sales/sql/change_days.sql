SELECT id, createddate, createddate::DATE AS change_day, change_day::TIMESTAMP AS day_start,
    (createddate - INTERVAL 1 MICROSECOND)::DATE + 1 AS first_whole_day
FROM field_history
