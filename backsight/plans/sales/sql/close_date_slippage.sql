-- uses: typed_texts
SELECT opportunity_id, count(*) FILTER (moved_to > moved_from) AS pushes,
    count(*) FILTER (moved_to < moved_from) AS pulls,
    sum(moved_to - moved_from)::BIGINT AS net_days,
    greatest(max(moved_to - moved_from), 0)::INTEGER AS longest_push_days,
    count(*) FILTER (date_trunc('quarter', moved_to) > moved_from) AS quarter_slips
FROM (
    SELECT DISTINCT opportunity_id, createddate, a.as_date AS moved_from, b.as_date AS moved_to
    FROM field_history JOIN typed_texts a ON a.text = old_value JOIN typed_texts b ON b.text = new_value
    WHERE field = 'CloseDate' AND a.as_date <> b.as_date
)
GROUP BY ALL
