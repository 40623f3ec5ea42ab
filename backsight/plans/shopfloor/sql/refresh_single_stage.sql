-- uses: site_metrics_refresh
WITH calls(run_at, refreshed) AS (
    SELECT run_at, 'site' FROM runs
    UNION ALL SELECT unnest(['2024-05-10 13:00', '2024-06-03 13:00', '2024-06-14 13:00'])::TIMESTAMP, 'growth'
    UNION ALL SELECT unnest(['2024-05-24 14:00', '2024-06-03 14:00'])::TIMESTAMP, 'rolling'
),
site_totals AS (
    SELECT run_at, site_id, crm_account_id, month_start, {{ sum(@)::BIGINT AS @ }}
    FROM (
        SELECT DISTINCT ON (run_at, site_id, month_start) *
        FROM site_metrics_refresh JOIN calls ON refreshed = 'growth' AND updated_at <= run_at AND month_start <= run_at
        ORDER BY updated_at DESC
    ) LEFT JOIN crm_mapping USING (site_id)
    GROUP BY ALL
),
growth AS (
    SELECT crm_account_id, month_start, run_at AS updated_at, {{ sum(@) AS @ }}
    FROM site_totals
    GROUP BY crm_account_id, month_start, run_at
    QUALIFY run_at = min(run_at) OVER (PARTITION BY crm_account_id, month_start)
        OR month_start = date_trunc('month', run_at)
        OR crm_account_id IS NULL
),
rolling AS (
    SELECT crm_account_id, month_start, run_at AS updated_at,
        {{ sum(@) OVER (PARTITION BY run_at, crm_account_id ORDER BY month_start ROWS 11 PRECEDING) AS @ }}
    FROM (
        SELECT DISTINCT ON (run_at, crm_account_id, month_start) *
        FROM growth JOIN calls ON refreshed = 'rolling' AND updated_at <= run_at
        WHERE month_start < date_trunc('month', run_at)
        ORDER BY updated_at DESC
    )
),
stored AS (
    SELECT run_at, 'site_metrics' AS table_name, month_start, updated_at, {{ @ }}
    FROM site_metrics_refresh JOIN calls ON updated_at <= run_at
    UNION ALL
    SELECT run_at, 'account_growth', month_start, updated_at, {{ @ }} FROM growth JOIN calls ON updated_at <= run_at
    UNION ALL
    SELECT run_at, 'rolling_yoy', month_start, updated_at, {{ @ }} FROM rolling JOIN calls ON updated_at <= run_at
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY run_at, crm_account_id, month_start)
        OR crm_account_id IS NULL
)
SELECT run_at, table_name, month_start, count(*) AS stored_rows,
    count(*) FILTER (updated_at = run_at) AS written_rows, {{ sum(@)::BIGINT AS @ }}
FROM stored
GROUP BY run_at, table_name, month_start
