-- The step at which each linked row stops.
-- uses: linked_entries
SELECT series_code,
       CASE WHEN session_row_no IS NULL THEN 'no_race_session'
            WHEN schedule_row_no IS NULL THEN 'no_schedule'
            WHEN race_id IS NULL THEN 'no_date_match'
            WHEN result_row_no IS NULL THEN 'no_name_match'
            WHEN team_key_y IS NULL THEN 'no_team'
            ELSE 'linked' END AS outcome,
       count(*) AS link_rows, count(DISTINCT entry_row_no) AS entry_count
FROM linked_entries LEFT JOIN season_races ON row_no = schedule_row_no
GROUP BY ALL
