-- Results with markers as null and number text converted.
SELECT row_no, race_id, driver_id, constructor_id, grid, place AS finish_position,
       if(points::VARCHAR LIKE '%nan', NULL, points) AS points, laps,
       nullif(nullif(race_time, ''), '\N') AS race_time, lap AS fastest_lap, speed AS fastest_lap_speed, drop_date,
       concat_ws(',',
           if(finish_position NOT IN ('', '\N') AND place IS NULL, 'finish_position', NULL),
           if(fastest_lap NOT IN ('', '\N') AND lap IS NULL, 'fastest_lap', NULL),
           if(fastest_lap_speed NOT IN ('', '\N') AND speed IS NULL, 'fastest_lap_speed', NULL)) AS failed_columns
FROM (
    SELECT *,
       CASE WHEN regexp_full_match(finish_position, ' *[+-]?\d{1,18}(\.0+)? *')
            THEN try_cast(split_part(trim(finish_position), '.', 1) AS BIGINT) END AS place,
       CASE WHEN regexp_full_match(fastest_lap, ' *[+-]?\d{1,18}(\.0+)? *')
            THEN try_cast(split_part(trim(fastest_lap), '.', 1) AS BIGINT) END AS lap,
       CASE WHEN regexp_full_match(fastest_lap_speed, ' *[+-]?\d{1,18}(\.\d+)? *')
            THEN try_cast(trim(fastest_lap_speed) AS DOUBLE) END AS speed
    FROM race_results
)
