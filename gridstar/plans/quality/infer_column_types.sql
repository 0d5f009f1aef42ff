-- The narrowest warehouse type of each raw column.
WITH cells AS (
    SELECT 'races' AS table_name, *
    FROM (UNPIVOT (SELECT {'written': COLUMNS(*)::VARCHAR, 'stored': typeof(COLUMNS(*))} AS "\0" FROM races)
        ON COLUMNS(*))
    UNION ALL
    SELECT 'race_results' AS table_name, *
    FROM (UNPIVOT (SELECT {'written': COLUMNS(*)::VARCHAR, 'stored': typeof(COLUMNS(*))} AS "\0" FROM race_results)
        ON COLUMNS(*))
    UNION ALL
    SELECT 'seasons' AS table_name, *
    FROM (UNPIVOT (SELECT {'written': COLUMNS(*)::VARCHAR, 'stored': typeof(COLUMNS(*))} AS "\0" FROM seasons)
        ON COLUMNS(*))
    UNION ALL
    SELECT 'race_sessions' AS table_name, *
    FROM (UNPIVOT (SELECT {'written': COLUMNS(*)::VARCHAR, 'stored': typeof(COLUMNS(*))} AS "\0" FROM race_sessions)
        ON COLUMNS(*))
), judged AS (
    SELECT table_name, name AS column_name, value.stored AS stored, value.written AS cell,
           coalesce(cell IN ('', '\N') OR (stored = 'DOUBLE' AND cell LIKE '%nan'), true) AS missing,
       CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(cell[:19] AS TIMESTAMP) END AS moment
    FROM cells
)
SELECT table_name, column_name, count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (NOT missing) AS present_count,
       if(stored = 'VARCHAR', count(*) FILTER (regexp_full_match(cell, ' *[+-]?\d{1,18}(\.0+)? *')), NULL)
           AS whole_count,
       if(stored = 'VARCHAR', count(*) FILTER (regexp_full_match(cell, ' *[+-]?\d{1,18}(\.\d+)? *')), NULL)
           AS number_count,
       if(stored = 'VARCHAR', count(moment), NULL) AS time_count,
       CASE WHEN stored = 'DATE' THEN 'timestamp'
            WHEN stored != 'VARCHAR' THEN lower(stored)
            WHEN present_count = 0 THEN 'string'
            WHEN whole_count = present_count THEN 'bigint'
            WHEN number_count = present_count THEN 'double'
            WHEN time_count = present_count THEN 'timestamp'
            ELSE 'string' END AS warehouse_type
FROM judged
GROUP BY table_name, column_name, stored
