SELECT id, opportunity_id, field, createddate, (
    SELECT count(DISTINCT later.createddate)
    FROM field_history later
    WHERE later.opportunity_id = h.opportunity_id AND later.field = h.field
        AND later.createddate::DATE = h.createddate::DATE AND later.createddate >= h.createddate
) AS time_rank
FROM field_history h
