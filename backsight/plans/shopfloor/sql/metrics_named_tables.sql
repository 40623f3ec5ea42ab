-- uses: stored_metrics, site_metrics_compaction
WITH seen AS (
    SELECT 'run_' || run_no AS read_after, stored_metrics.*
    FROM stored_metrics JOIN runs ON updated_at <= run_at WHERE table_name <> 'rolling_yoy'
    UNION ALL
    SELECT 'run_' || runs.run_no, 'rolling_yoy', month_start, updated_at, {{ sum_@ }}
    FROM rolling_by_run computed JOIN runs ON computed.run_no BETWEEN 1 AND runs.run_no
    WHERE updated_at = run_at OR crm_account_id IS NULL
    UNION ALL
    SELECT 'compaction', * FROM stored_metrics WHERE table_name <> 'site_metrics'
    UNION ALL
    SELECT 'compaction', 'site_metrics', month_start, updated_at, {{ @ }} FROM site_metrics_compaction
)
SELECT read_after, table_name, month_start, updated_at, count(*) AS stored_rows, {{ sum(@)::BIGINT AS @ }}
FROM seen
GROUP BY ALL
