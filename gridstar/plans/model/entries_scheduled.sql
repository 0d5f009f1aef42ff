-- Entries with their race session and its weekend.
-- uses: race_weekends
SELECT e.row_no AS entry_row_no, s.row_no AS session_row_no, w.schedule_row_no, s.race_key, w.season_key,
       w.series_code, w.weekend_start, w.weekend_end
FROM session_entries e
LEFT JOIN (SELECT * FROM race_sessions WHERE description = 'Race') s ON s.event_key = e.event_key
LEFT JOIN race_weekends w ON w.race_key = s.race_key
