-- uses: account_growth_refresh
SELECT * FROM account_growth_refresh WHERE updated_at = TIMESTAMP '2024-06-14 12:00'
