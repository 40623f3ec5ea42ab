-- uses: typed_texts
WITH looked_up AS (
    SELECT s.id, s.opportunity_id, s.createddate, s.new_value AS stage,
        CASE WHEN min(a.createddate) <= s.createddate THEN 'change' WHEN count(a.id) > 0 THEN 'initial'
            ELSE 'current' END
            AS amount_source,
        CASE amount_source
            WHEN 'change' THEN last(a.new_value ORDER BY a.createddate, a.id) FILTER (a.createddate <= s.createddate)
            ELSE first(a.old_value ORDER BY a.createddate, a.id)
        END AS text
    FROM field_history s
    LEFT JOIN (FROM field_history WHERE field = 'Amount') a USING (opportunity_id)
    WHERE s.field = 'StageName'
    GROUP BY s.id, s.opportunity_id, s.createddate, s.new_value
)
SELECT id, opportunity_id, createddate, looked_up.stage, if(amount_source = 'current', amount, as_money) AS amount,
    amount_source
FROM looked_up JOIN opportunity USING (opportunity_id) LEFT JOIN typed_texts USING (text)
