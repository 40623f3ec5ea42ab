SELECT id, opportunity_id, field, createddate,
    lag(createddate) OVER timeline AS previous_change, lead(createddate) OVER timeline AS next_change
FROM field_history
WINDOW timeline AS (PARTITION BY opportunity_id, field ORDER BY createddate, id)
