-- uses: closed_site_months
SELECT site_id, month_start, activity, avg(activity) OVER year_before AS baseline_mean,
    stddev_samp(activity) OVER year_before AS baseline_stddev, (activity - baseline_mean) / baseline_stddev AS z_score
FROM closed_site_months
WINDOW year_before AS (PARTITION BY site_id ORDER BY month_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY month_start >= DATE '2021-01-01'
    AND min(activity) OVER year_before < max(activity) OVER year_before
    AND round(abs(z_score), 6) > 3
