-- Each race's first race session, with clock times.
SELECT race_key, description AS race_description,
       CASE WHEN regexp_full_match(scheduled, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(scheduled[:19] AS TIMESTAMP) END AS scheduled_start,
       CASE WHEN regexp_full_match(scheduled_end, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(scheduled_end[:19] AS TIMESTAMP) END AS scheduled_end,
       status AS race_status, air_temperature, track_temperature, humidity, weather
FROM race_sessions
WHERE description = 'Race'
QUALIFY row_number() OVER (PARTITION BY race_key ORDER BY row_no) = 1
