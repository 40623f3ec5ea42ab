-- uses: stored_metrics
WITH after_run AS (
    SELECT run_at, stored_metrics.*
    FROM stored_metrics JOIN runs ON updated_at <= run_at WHERE table_name <> 'rolling_yoy'
    UNION ALL
    SELECT run_at, 'rolling_yoy', month_start, updated_at, {{ sum_@ }}
    FROM rolling_by_run computed JOIN runs ON computed.run_no BETWEEN 1 AND runs.run_no
    WHERE updated_at = run_at OR crm_account_id IS NULL
)
SELECT run_at, table_name, count(updated_at) AS stored_rows, count(*) FILTER (updated_at = run_at) AS written_rows,
    {{ sum(if(updated_at = run_at, @, 0))::BIGINT AS @ }}
FROM (SELECT run_at, unnest(['site_metrics', 'account_growth', 'rolling_yoy']) AS table_name FROM runs)
LEFT JOIN after_run USING (run_at, table_name)
GROUP BY run_at, table_name
