-- Each car's time from its gap to the first timed winner.
-- uses: race_time_parse
SELECT *,
       if(total_micros >= 3600000000, printf('%02d:', total_micros // 3600000000), '')
           || printf('%02d:%02d.%03d', total_micros // 60000000 % 60, total_micros // 1000000 % 60,
               total_micros // 1000 % 1000)
           AS total_race_time
FROM (
    SELECT row_no, race_id, micros AS own_micros,
           arg_min(micros, row_no) FILTER (finish_position = '1' AND micros IS NOT NULL) OVER (PARTITION BY race_id)
               AS winner_micros,
           if(finish_position = '1', micros, winner_micros + micros) AS total_micros
    FROM race_results JOIN race_time_parse USING (row_no)
)
