-- uses: rolling_yoy_merge
SELECT * FROM rolling_yoy_merge
