-- The six tables' sizes, and the run that writes each if the first stops after two.
-- uses: fact_build driver_dim team_dim venue_dim season_dim race_event_dim
SELECT 'fact_table' AS table_name, count(*) AS row_count, 1 AS written_in_run FROM fact_build
UNION ALL SELECT 'driver_dim', count(*), 1 FROM driver_dim
UNION ALL SELECT 'venue_dim', count(*), 2 FROM venue_dim
UNION ALL SELECT 'team_dim', count(*), 2 FROM team_dim
UNION ALL SELECT 'season_dim', count(*), 2 FROM season_dim
UNION ALL SELECT 'race_event_dim', count(*), 2 FROM race_event_dim
