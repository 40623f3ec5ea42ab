-- uses: field_version_log
SELECT opportunity_id, field, valid_from, new_value FROM field_version_log WHERE origin = 0
