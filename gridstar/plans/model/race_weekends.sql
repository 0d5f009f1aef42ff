-- The event feed's races with their weekends as clock times.
SELECT row_no AS schedule_row_no, race_key, season_key, series_code,
       CASE WHEN regexp_full_match(scheduled, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(scheduled[:19] AS TIMESTAMP) END AS weekend_start,
       CASE WHEN regexp_full_match(scheduled_end, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(scheduled_end[:19] AS TIMESTAMP) END AS weekend_end
FROM season_races
