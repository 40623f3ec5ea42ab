-- uses: reporting_days
SELECT * FROM reporting_days WHERE dayname(scaffold_date) = 'Monday' OR day(scaffold_date) IN (1, 15)
