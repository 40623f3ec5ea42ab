-- uses: closed_site_months
SELECT idle.site_id, min(idle.month_start) AS first_month, max(idle.month_start) AS last_month,
    count(*)::INTEGER AS idle_months, busy.activity AS activity_before, last_month = DATE '2024-05-01' AS ongoing
FROM (FROM closed_site_months WHERE activity = 0) idle
ASOF JOIN (FROM closed_site_months WHERE activity > 0) busy
    ON busy.site_id = idle.site_id AND busy.month_start < idle.month_start
GROUP BY idle.site_id, busy.month_start, busy.activity
HAVING idle_months >= 2
