SELECT opportunity_id, field, valid_from,
    lead(valid_from) OVER (PARTITION BY opportunity_id, field ORDER BY valid_from) AS valid_to, id AS change_id,
    new_value
FROM (
    SELECT DISTINCT ON (opportunity_id, field, valid_from) *, createddate::DATE AS valid_from
    FROM field_history
    ORDER BY createddate DESC, id DESC
)
