-- The race performance facts.
-- uses: linked_entries clean_results race_time_parse
WITH timed AS (
    SELECT l.*, v.venue_key, r.fastest_lap, e.fastest_lap_time, c.fastest_lap_speed, c.points, e.pitstop_count,
           e.status,
           arg_min(micros, (entry_row_no, result_row_no)) FILTER (finish_position_x = 1 AND micros IS NOT NULL)
               OVER (PARTITION BY l.race_key) AS winner,
           if(finish_position_x = 1, micros, winner + micros) AS total
    FROM linked_entries l
    JOIN session_entries e ON e.row_no = l.entry_row_no
    LEFT JOIN race_results r ON r.row_no = l.result_row_no
    LEFT JOIN clean_results c ON c.row_no = l.result_row_no
    LEFT JOIN race_time_parse t ON t.row_no = l.result_row_no
    LEFT JOIN race_venues v ON v.race_key = l.race_key
)
SELECT nullif(coalesce(race_key, 'nan') || coalesce(driver_key, 'nan') || coalesce(team_key_y, 'nan'), '\N')
           AS performance_key,
       nullif(race_key, '\N') AS race_key, nullif(driver_key, '\N') AS driver_key, nullif(team_key_y, '\N') AS team_key,
       nullif(venue_key, '\N') AS venue_key, nullif(season_key, '\N') AS season_key,
       nullif(fastest_lap, '\N') AS fastest_lap, nullif(fastest_lap_time, '\N') AS fastest_lap_time, fastest_lap_speed,
       laps_x AS total_laps, finish_position_x AS final_position, grid_x AS grid_position, points, pitstop_count,
       if(total >= 3600000000, printf('%02d:', total // 3600000000), '')
           || printf('%02d:%02d.%03d', total // 60000000 % 60, total // 1000000 % 60, total // 1000 % 1000)
           AS total_race_time,
       nullif(status, '\N') AS status
FROM timed
