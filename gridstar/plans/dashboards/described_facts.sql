-- Every stored fact, with whichever of its dimensions are known.
-- uses: driver_dim team_dim race_event_dim season_dim venue_dim
SELECT *, year(end_date)::INTEGER AS end_year, month(scheduled_start)::INTEGER AS race_month
FROM (SELECT * REPLACE (if(fastest_lap_speed::VARCHAR LIKE '%nan', NULL, fastest_lap_speed) AS fastest_lap_speed,
                        if(points::VARCHAR LIKE '%nan', NULL, points) AS points)
      FROM stored_facts)
LEFT JOIN driver_dim USING (driver_key)
LEFT JOIN team_dim USING (team_key)
LEFT JOIN race_event_dim USING (race_key)
LEFT JOIN season_dim USING (season_key)
LEFT JOIN venue_dim USING (venue_key)
