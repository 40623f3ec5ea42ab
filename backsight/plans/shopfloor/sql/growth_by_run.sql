-- uses: site_totals_by_run
SELECT run_no, crm_account_id, month_start,
    {{
        sum_@, prev_@, prev_year_@,
        (sum_@ / nullif(prev_@, 0) - 1) * 100 AS mom_@,
        (sum_@ / nullif(prev_year_@, 0) - 1) * 100 AS yoy_@
    }},
    run_at AS updated_at
FROM (
    SELECT run_no, run_at, crm_account_id, month_start, sum(COLUMNS('^(sum|prev)_'))::BIGINT
    FROM site_totals_by_run
    GROUP BY ALL
)
