SELECT opportunity_id, stage AS main_stage, name AS owner, close_date, amount, forecast_acv, forecast_total_acv_backup
FROM opportunity LEFT JOIN crm_user ON id = opportunity_owner
