SELECT id, opportunity_id, field, createddate, old_value, new_value, loaded_at FROM field_history
