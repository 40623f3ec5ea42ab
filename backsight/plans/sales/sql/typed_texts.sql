-- Every text in the log, with what it means as money and as a date.
SELECT text,
    CASE WHEN regexp_full_match(text, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
        THEN try_cast(text AS DECIMAL(18, 2)) END AS as_money,
    CASE WHEN length(text) = 10 AND try_cast(text AS DATE)::VARCHAR = text THEN try_cast(text AS DATE) END AS as_date
FROM (SELECT old_value AS text FROM field_history UNION SELECT new_value FROM field_history)
