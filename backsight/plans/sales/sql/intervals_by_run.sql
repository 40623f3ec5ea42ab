-- uses: versions_by_run
SELECT r.run_no, o.opportunity_id, opportunity_name, field, origin, new_value,
    coalesce(v.valid_from, created_date) AS valid_from,
    coalesce(lead(v.valid_from) OVER namesakes, run_at::DATE + 1) AS valid_to
FROM opportunity o
JOIN runs r ON created_date <= sees_until AND r.run_no IN (1, 3)
LEFT JOIN (FROM versions_by_run WHERE new_value IS NOT NULL) v
    ON v.run_no = r.run_no AND v.opportunity_id = o.opportunity_id
WINDOW namesakes AS (PARTITION BY r.run_no, opportunity_name, field ORDER BY v.valid_from, origin, o.opportunity_id)
