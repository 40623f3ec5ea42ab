-- uses: changes_by_run
SELECT *, count(*) OVER tie AS tied_rows,
    coalesce(list_contains(
        list(old_value) OVER (tie ORDER BY id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING EXCLUDE CURRENT ROW),
        new_value
    ), false) AS superseded
FROM changes_by_run
WHERE tied
WINDOW tie AS (PARTITION BY run_no, opportunity_id, field, createddate)
