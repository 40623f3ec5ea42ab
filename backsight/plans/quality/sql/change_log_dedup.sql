SELECT min(id) AS id, opportunity_id, field, createddate, old_value, new_value, min(loaded_at) AS loaded_at,
    count(*) AS copies
FROM field_history
GROUP BY ALL
