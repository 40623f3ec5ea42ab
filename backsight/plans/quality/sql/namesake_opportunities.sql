WITH deals AS (
    SELECT opportunity_id, opportunity_name, list(DISTINCT field) FILTER (new_value IS NOT NULL) AS fields
    FROM opportunity LEFT JOIN field_history USING (opportunity_id)
    GROUP BY ALL
)
SELECT a.opportunity_id, a.opportunity_name, count(*) AS namesakes,
    coalesce(len(list_intersect(a.fields, flatten(list(b.fields)))), 0) AS contested_fields
FROM deals a JOIN deals b
    ON a.opportunity_name IS NOT DISTINCT FROM b.opportunity_name AND a.opportunity_id <> b.opportunity_id
GROUP BY a.opportunity_id, a.opportunity_name, a.fields
