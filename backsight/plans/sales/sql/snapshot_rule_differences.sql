-- uses: opportunity_snapshots, opportunity_end_of_day
SELECT scaffold_date, opportunity_id,
    CASE WHEN a.opportunity_id IS NULL THEN 'missing' WHEN b.opportunity_id IS NULL THEN 'extra'
        ELSE 'values' END AS difference,
    CASE WHEN difference = 'values' THEN concat_ws(',',
        if(a.amount IS DISTINCT FROM b.amount, 'amount', NULL),
        if(a.close_date IS DISTINCT FROM b.close_date, 'close_date', NULL),
        if(a.forecast_acv IS DISTINCT FROM b.forecast_acv, 'forecast_acv', NULL),
        if(a.forecast_total_acv_backup IS DISTINCT FROM b.forecast_total_acv_backup, 'forecast_total_acv_backup', NULL),
        if(a.main_stage IS DISTINCT FROM b.main_stage, 'main_stage', NULL),
        if(a.owner IS DISTINCT FROM b.owner, 'owner', NULL)
    ) END AS differing_columns
FROM (FROM opportunity_snapshots WHERE opportunity_id IS NOT NULL) a
FULL JOIN opportunity_end_of_day b USING (scaffold_date, opportunity_id)
WHERE differing_columns IS DISTINCT FROM ''
