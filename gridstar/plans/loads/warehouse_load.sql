-- The profile of the six tables of a full load.
-- uses: fact_build driver_dim team_dim venue_dim season_dim race_event_dim
WITH cells AS (
    SELECT 'fact_table' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_build) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'driver_dim' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM driver_dim) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'team_dim' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM team_dim) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'venue_dim' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM venue_dim) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'season_dim' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM season_dim) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'race_event_dim' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM race_event_dim) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(cell) AS filled_count,
       count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
