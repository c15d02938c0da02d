-- What each monthly run takes. A row skipped by one run is skipped by all later ones.
WITH runs AS (
    SELECT dataset, run_no, count(*) AS taken, count(DISTINCT id) AS merged, max(_loaded_at) AS newest
    FROM (
        SELECT *, if(_source_file < '2023-12', 1, if(_source_file < '2024-01', 2, 3)) AS run_no
        FROM versioned_rows
        QUALIFY coalesce(_loaded_at > max(_loaded_at) OVER (
            PARTITION BY dataset ORDER BY run_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), true)
    )
    GROUP BY ALL
)
SELECT dataset, run_no, coalesce(taken, 0) AS rows_taken, coalesce(merged, 0) AS rows_merged,
    coalesce(sum(merged) OVER so_far, 0)::BIGINT AS target_rows, max(newest) OVER so_far AS high_water
FROM (SELECT DISTINCT dataset, unnest([1, 2, 3]) AS run_no FROM runs) LEFT JOIN runs USING (dataset, run_no)
WINDOW so_far AS (PARTITION BY dataset ORDER BY run_no)
