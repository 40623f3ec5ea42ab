-- uses: closed_site_months
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS age_months, count(*) AS cohort_sites,
    count(*) FILTER (activity > 0) AS active_sites, sum(activity)::BIGINT AS activity,
    active_sites / cohort_sites AS retention
FROM (SELECT *, min(month_start) FILTER (activity > 0) OVER (PARTITION BY site_id) AS cohort_month
    FROM closed_site_months)
WHERE month_start >= cohort_month
GROUP BY cohort_month, age_months
