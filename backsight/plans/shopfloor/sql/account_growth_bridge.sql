-- uses: closed_site_months, account_links
WITH sites AS (
    SELECT site_id, month_start, activity AS c, lag(activity, 12) OVER (PARTITION BY site_id ORDER BY month_start) AS p
    FROM closed_site_months
)
SELECT crm_account_id, month_start, sum(p)::BIGINT AS prev_year_activity,
    sum(if(p = 0, c, 0))::BIGINT AS started,
    sum(if(c > p AND p > 0, c - p, 0))::BIGINT AS grown,
    sum(if(p > c AND c > 0, p - c, 0))::BIGINT AS shrunk,
    sum(if(c = 0, p, 0))::BIGINT AS stopped,
    sum(c)::BIGINT AS activity,
    (grown - shrunk) / sum(p) FILTER (c > 0 AND p > 0) * 100 AS same_site_pct
FROM sites JOIN account_links USING (site_id)
WHERE month_start >= DATE '2021-01-01'
GROUP BY crm_account_id, month_start
