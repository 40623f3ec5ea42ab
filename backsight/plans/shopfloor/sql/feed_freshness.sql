-- uses: feed_freshness_log
SELECT * FROM feed_freshness_log WHERE updated_at = TIMESTAMP '2024-06-14 12:00'
