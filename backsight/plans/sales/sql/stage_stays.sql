SELECT opportunity_id, row_number() OVER deal AS stay_no, new_value AS stage, createddate AS entered_at,
    lead(createddate) OVER deal AS left_at, date_sub('second', entered_at, left_at) AS stay_seconds,
    row_number() OVER (PARTITION BY opportunity_id, new_value ORDER BY createddate, id) AS visit_no
FROM (
    FROM field_history
    WHERE field = 'StageName' AND new_value IS NOT NULL
    QUALIFY new_value IS DISTINCT FROM lag(new_value) OVER (PARTITION BY opportunity_id ORDER BY createddate, id)
)
WINDOW deal AS (PARTITION BY opportunity_id ORDER BY createddate, id)
