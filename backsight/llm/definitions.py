"""Reference DuckDB SQL for the queries, where expressible in SQL. Tests validate the Spark output against it."""

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, coalesce(length(text), 0) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER by_precedence AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER by_precedence = 1 AS kept,
       text_sha256
FROM hashed
WINDOW by_precedence AS (PARTITION BY text_sha256 ORDER BY size DESC, doc_id NULLS LAST)
"""
