-- The default runs, with the latest load time that each one sees.
SELECT * FROM (VALUES
    (TIMESTAMP '2024-05-10 12:00', TIMESTAMP '2024-05-10 12:00', 1),
    (TIMESTAMP '2024-05-24 12:00', TIMESTAMP '2024-05-24 12:00', 2),
    (TIMESTAMP '2024-06-14 12:00', TIMESTAMP '9999-12-31 23:59:59.999999', 3)
) AS run(run_at, sees_until, run_no)
