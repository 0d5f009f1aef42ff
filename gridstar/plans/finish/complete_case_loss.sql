-- The rows that each column's nulls cost.
-- uses: star_join
WITH flags AS (
    UNPIVOT (SELECT row_number() OVER () AS fact_no, COLUMNS(*) IS NULL AS "\0" FROM star_join)
    ON COLUMNS(* EXCLUDE fact_no) INTO NAME column_name VALUE missing
)
SELECT column_name, count(*) FILTER (missing) AS null_rows, count(*) FILTER (missing AND gaps = 1) AS sole_cause_rows,
       count(*) AS total_rows, count(*) FILTER (gaps = 0) AS complete_rows
FROM (SELECT *, count(*) FILTER (missing) OVER (PARTITION BY fact_no) AS gaps FROM flags)
GROUP BY column_name
