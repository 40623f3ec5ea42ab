-- uses: closed_account_months
-- What account_activity_forecast is set beside.
SELECT *, lag(activity, 12) OVER (PARTITION BY crm_account_id ORDER BY month_start) AS prev_year_activity
FROM closed_account_months
QUALIFY month_start >= DATE '2024-03-01'
