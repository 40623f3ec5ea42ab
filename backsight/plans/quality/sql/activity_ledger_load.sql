-- uses: activity_records, site_hierarchy
SELECT * EXCLUDE (defect), coalesce(defect, if(row_number() OVER deliveries > 1, 'repeat', NULL)) AS problem
FROM (
    SELECT *,
        CASE
            WHEN record_id IS NULL THEN 'no_id'
            WHEN site_id IS NULL THEN 'no_site'
            WHEN site_id NOT IN (SELECT site_id FROM site_hierarchy) THEN 'unknown_site'
            WHEN created_at IS NULL THEN 'no_time'
            WHEN created_at > loaded_at THEN 'future'
        END AS defect
    FROM activity_records
)
WINDOW deliveries
    AS (PARTITION BY record_type, record_id, defect ORDER BY loaded_at DESC, created_at DESC, site_id DESC)
