WITH starts AS (
    SELECT opportunity_id, createddate AS first_change
    FROM (SELECT DISTINCT opportunity_id, createddate FROM field_history)
    QUALIFY count(*) OVER (PARTITION BY opportunity_id ORDER BY createddate RANGE INTERVAL 30 MINUTE PRECEDING) = 1
)
SELECT h.opportunity_id, first_change, max(createddate) AS last_change, count(*) AS changes,
    count(*) FILTER (field = 'StageName') AS stage_changes
FROM field_history h ASOF JOIN starts ON starts.opportunity_id = h.opportunity_id AND first_change <= createddate
GROUP BY ALL
