WITH counted AS (
    SELECT date_trunc('quarter', createddate)::DATE AS quarter_start, deal_type,
        old_value AS from_stage, new_value AS to_stage,
        count(DISTINCT (opportunity_id, createddate)) AS moves, count(DISTINCT opportunity_id) AS opportunities
    FROM field_history JOIN opportunity USING (opportunity_id)
    WHERE field = 'StageName' AND old_value <> new_value
    GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY quarter_start, deal_type, from_stage) AS move_share FROM counted
