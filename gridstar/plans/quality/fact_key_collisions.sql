-- Performance keys that occur more than once.
SELECT performance_key, count(*) AS row_count, count(DISTINCT f) AS distinct_rows,
       CASE WHEN distinct_rows = 1 THEN 'repeat'
            WHEN count(race_key || driver_key || team_key) < row_count THEN 'missing_part'
            ELSE 'conflict' END AS cause
FROM stored_facts f
GROUP BY performance_key
HAVING row_count > 1
