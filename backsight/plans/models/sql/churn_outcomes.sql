-- uses: closed_site_months
-- What site_churn_model predicts.
SELECT site_id,
    (sum(activity) FILTER (month_start BETWEEN DATE '2023-09-01' AND DATE '2023-11-01'))::BIGINT AS recent_activity,
    sum(activity) FILTER (month_start >= DATE '2024-03-01') = 0 AS churned
FROM closed_site_months
GROUP BY site_id
HAVING recent_activity > 0
