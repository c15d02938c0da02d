-- The three monthly runs. Each sees the files that sort below its cut-off, and the last has none.
FROM (VALUES (1, '2023-12'), (2, '2024-01'), (3, NULL)) AS runs (run_no, cut_off)
