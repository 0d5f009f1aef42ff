-- Entries beside the results of the same race and driver name.
-- uses: entries_scheduled race_date_match results_enriched
SELECT s.entry_row_no, s.session_row_no, s.schedule_row_no, n.result_row_no, s.race_key, s.season_key, m.race_id,
       e.driver_key, e.driver_name, n.driver_id, e.team_key AS team_key_x, n.team_key AS team_key_y,
       e.finish_position AS finish_position_x, r.finish_position AS finish_position_y, e.grid AS grid_x,
       r.grid AS grid_y, e.laps AS laps_x, r.laps AS laps_y, e.race_time AS race_time_x, r.race_time AS race_time_y
FROM entries_scheduled s
JOIN session_entries e ON e.row_no = s.entry_row_no
LEFT JOIN race_date_match m ON m.schedule_row_no = s.schedule_row_no
LEFT JOIN results_enriched n ON n.race_id = m.race_id AND n.driver_name = e.driver_name
LEFT JOIN race_results r ON r.row_no = n.result_row_no
