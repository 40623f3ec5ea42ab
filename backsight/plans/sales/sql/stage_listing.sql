-- uses: opportunity_snapshots
SELECT opportunity_name, scaffold_date, opportunity_id, main_stage FROM opportunity_snapshots
