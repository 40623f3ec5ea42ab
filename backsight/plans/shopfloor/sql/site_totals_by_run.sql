-- uses: site_metrics_refresh, site_monthly_metrics
-- Runs 1 to 3 read the newest site rows stored by then. Run 0 is a first load at the time of run 3.
WITH site_rows AS (
    (
        SELECT DISTINCT ON (run_no, site_id, month_start) run_no, run_at, versions.*
        FROM site_metrics_refresh versions JOIN runs ON updated_at <= run_at
        ORDER BY updated_at DESC
    )
    UNION ALL
    SELECT 0, updated_at, * FROM site_monthly_metrics
),
totals AS (
    SELECT run_no, run_at, site_id, crm_account_id, month_start, {{ sum(@)::BIGINT AS sum_@ }}
    FROM site_rows LEFT JOIN crm_mapping USING (site_id)
    GROUP BY ALL
)
SELECT *, {{ lag(sum_@, 1) OVER site AS prev_@, lag(sum_@, 12) OVER site AS prev_year_@ }}
FROM totals
WINDOW site AS (PARTITION BY run_no, site_id ORDER BY month_start, crm_account_id NULLS LAST)
