-- uses: field_validity_intervals, reporting_dates
SELECT scaffold_date, opportunity_id, field, origin, valid_from, valid_to
FROM reporting_dates LEFT JOIN field_validity_intervals ON scaffold_date BETWEEN valid_from AND valid_to
