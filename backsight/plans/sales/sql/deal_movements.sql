-- uses: opportunity_end_of_day
SELECT scaffold_date, opportunity_id, row_number() OVER deal = 1 AS is_new,
    lag(main_stage) OVER deal AS old_main_stage, main_stage AS new_main_stage,
    lag(amount) OVER deal AS old_amount, amount AS new_amount,
    lag(close_date) OVER deal AS old_close_date, close_date AS new_close_date
FROM opportunity_end_of_day
WINDOW deal AS (PARTITION BY opportunity_id ORDER BY scaffold_date)
QUALIFY scaffold_date > DATE '2023-01-01' AND (
    is_new
    OR old_main_stage IS DISTINCT FROM main_stage
    OR old_amount IS DISTINCT FROM amount
    OR old_close_date IS DISTINCT FROM close_date
)
