-- Present and unreadable values of the raw columns that a load converts.
-- uses: race_time_parse
WITH cells(table_name, column_name, cell) AS (
    SELECT 'races', 'race_date', race_date FROM races
    UNION ALL SELECT 'race_results', 'fastest_lap_speed', fastest_lap_speed FROM race_results
    UNION ALL SELECT 'seasons', 'scheduled', scheduled FROM seasons
    UNION ALL SELECT 'seasons', 'scheduled_end', scheduled_end FROM seasons
    UNION ALL SELECT 'season_races', 'scheduled', scheduled FROM season_races
    UNION ALL SELECT 'season_races', 'scheduled_end', scheduled_end FROM season_races
    UNION ALL SELECT 'race_sessions', 'scheduled', scheduled FROM race_sessions
    UNION ALL SELECT 'race_sessions', 'scheduled_end', scheduled_end FROM race_sessions
), converted AS (
    SELECT *,
       CASE WHEN regexp_full_match(cell, ' *[+-]?\d{1,18}(\.\d+)? *')
            THEN try_cast(trim(cell) AS DOUBLE) END AS speed,
       CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(cell[:19] AS TIMESTAMP) END AS moment
    FROM cells
)
SELECT table_name, column_name, count(*) FILTER (cell NOT IN ('', '\N')) AS present_count,
       present_count - if(table_name = 'race_results', count(speed), count(moment)) AS failed_count
FROM converted
GROUP BY table_name, column_name
UNION ALL
SELECT 'race_results', 'race_time', count(*), count(*) - count(micros)
FROM race_results JOIN race_time_parse USING (row_no)
WHERE race_time NOT IN ('', '\N')
