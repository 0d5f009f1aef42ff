-- The stored facts that all five dimensions know.
-- uses: driver_dim team_dim race_event_dim season_dim venue_dim
SELECT *
FROM (SELECT * REPLACE (if(fastest_lap_speed::VARCHAR LIKE '%nan', NULL, fastest_lap_speed) AS fastest_lap_speed,
                        if(points::VARCHAR LIKE '%nan', NULL, points) AS points)
      FROM stored_facts)
JOIN driver_dim USING (driver_key)
JOIN team_dim USING (team_key)
JOIN race_event_dim USING (race_key)
JOIN season_dim USING (season_key)
JOIN venue_dim USING (venue_key)
