SELECT id, opportunity_id, field, createddate, old_value IS NULL AS was_unset, new_value IS NOT NULL AS is_set
FROM field_history
WHERE old_value IS NULL OR new_value IS NULL
