-- uses: runs
-- The log as the first and the last run see it, with its ties marked.
SELECT *, createddate::DATE AS day,
    field <> 'Owner'
    AND count(*) OVER (PARTITION BY run_no, opportunity_id, field, createddate) > 1
    AND createddate = max(createddate) OVER (PARTITION BY run_no, opportunity_id, field, createddate::DATE) AS tied
FROM field_history JOIN runs ON loaded_at <= sees_until AND run_no IN (1, 3)
