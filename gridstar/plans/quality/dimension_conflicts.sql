-- Members whose source rows disagree.
WITH cells(dimension, member_key, attribute, cell, row_no) AS (
    SELECT 'driver', driver_key, 'driver_name', driver_name, row_no FROM session_entries
    UNION ALL SELECT 'driver', driver_key, 'driver_nationality', driver_nationality, row_no FROM session_entries
    UNION ALL SELECT 'team', team_key, 'team_name', team_name, row_no FROM race_teams
    UNION ALL SELECT 'team', team_key, 'team_nationality', team_nationality, row_no FROM race_teams
    UNION ALL SELECT 'venue', venue_key, 'venue_name', venue_name, row_no FROM race_venues
    UNION ALL SELECT 'venue', venue_key, 'country', country, row_no FROM race_venues
    UNION ALL SELECT 'venue', venue_key, 'venue_length',
    if(venue_length::VARCHAR LIKE '%nan', NULL, venue_length)::VARCHAR, row_no FROM race_venues
    UNION ALL SELECT 'venue', venue_key, 'laps', laps::VARCHAR, row_no FROM race_venues
)
SELECT dimension, member_key, attribute, count(DISTINCT [cell]) AS variants, count(*) AS source_rows,
       count(*) FILTER (cell IS DISTINCT FROM first_cell) AS differing_rows
FROM (SELECT *, first_value(cell) OVER (PARTITION BY dimension, member_key, attribute ORDER BY row_no) AS first_cell
      FROM cells WHERE member_key IS NOT NULL)
GROUP BY ALL
HAVING variants > 1
