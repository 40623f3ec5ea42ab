-- uses: winners_by_run, daily_changes_by_run
SELECT run_no, opportunity_id, field, valid_from, new_value, old_value, min(origin) AS origin
FROM (
    (
        SELECT DISTINCT ON (run_no, opportunity_id, field)
            run_no, opportunity_id, field, created_date::TIMESTAMP, old_value, NULL::VARCHAR, 0
        FROM changes_by_run LEFT JOIN opportunity USING (opportunity_id)
        WHERE NOT tied
        ORDER BY createddate, id
    )
    UNION ALL
    SELECT run_no, opportunity_id, field, day, new_value, old_value, 1 FROM daily_changes_by_run
    UNION ALL
    SELECT run_no, opportunity_id, field, createddate, new_value, old_value, 2 FROM winners_by_run
) AS version(run_no, opportunity_id, field, valid_from, new_value, old_value, origin)
GROUP BY ALL
