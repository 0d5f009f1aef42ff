-- Each weekend's first listed race within a day of it, by a plain range join.
-- uses: race_weekends
WITH windows AS (
    SELECT *, weekend_start - INTERVAL 1 DAY AS window_start, weekend_end + INTERVAL 1 DAY AS window_end
    FROM race_weekends
), dated AS (
    SELECT row_no, race_id, series_code,
       CASE WHEN regexp_full_match(race_date, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(race_date[:19] AS TIMESTAMP) END AS held
    FROM races
)
SELECT schedule_row_no, race_key, window_start, window_end, arg_min(race_id, row_no) AS race_id,
       count(row_no) AS candidates
FROM windows LEFT JOIN dated ON dated.series_code = windows.series_code AND held BETWEEN window_start AND window_end
GROUP BY ALL
