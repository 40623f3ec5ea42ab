-- uses: site_metrics_refresh, account_growth_refresh, rolling_yoy_merge
-- The rows of all three tables after the last run.
SELECT 'site_metrics' AS table_name, month_start, updated_at, {{ @ }} FROM site_metrics_refresh
UNION ALL
SELECT 'account_growth', month_start, updated_at, {{ sum_@ }} FROM account_growth_refresh
UNION ALL
SELECT 'rolling_yoy', month_start, updated_at, {{ sum_@ }} FROM rolling_yoy_merge
