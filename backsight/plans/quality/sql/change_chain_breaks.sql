SELECT id, opportunity_id, field, createddate, old_value, lag(id) OVER timeline AS previous_id,
    lag(new_value) OVER timeline AS previous_new_value, lag(createddate) OVER timeline = createddate AS same_instant
FROM field_history
WINDOW timeline AS (PARTITION BY opportunity_id, field ORDER BY createddate, id)
QUALIFY previous_id IS NOT NULL AND old_value IS DISTINCT FROM previous_new_value
