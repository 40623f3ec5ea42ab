-- uses: field_validity_intervals
SELECT * EXCLUDE (valid_to) FROM field_validity_intervals
