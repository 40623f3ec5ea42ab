-- uses: stage_stays
-- The values whose quantiles approx_stage_stay_quantiles estimates.
SELECT deal_type, stage, count(*) AS stays, list(stay_seconds) AS seconds
FROM stage_stays JOIN (SELECT opportunity_id, deal_type FROM opportunity) USING (opportunity_id)
WHERE left_at IS NOT NULL
GROUP BY ALL
