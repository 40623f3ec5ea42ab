-- uses: counts_by_run, site_month_grid
-- What each run computes, whether or not it stores it.
SELECT run_no, site_month_grid.*, {{ coalesce(@, 0) AS @ }}, run_at AS updated_at
FROM site_month_grid
JOIN runs ON month_start <= run_at + INTERVAL 1 MONTH
LEFT JOIN counts_by_run USING (run_no, site_id, month_start)
