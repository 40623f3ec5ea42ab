-- uses: opportunity_snapshots
SELECT scaffold_date, opportunity_currency,
    (row_number() OVER (peers ORDER BY amount DESC, opportunity_id))::INTEGER AS deal_rank,
    opportunity_id, main_stage, amount, amount / sum(amount) OVER peers AS value_share
FROM opportunity_snapshots
WHERE amount > 0 AND coalesce(main_stage, '') NOT IN ('Closed Won', 'Closed Lost')
WINDOW peers AS (PARTITION BY scaffold_date, opportunity_currency)
QUALIFY deal_rank <= 10
