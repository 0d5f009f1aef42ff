-- Each season's first row, with clock times.
SELECT season_key, description AS season,
       CASE WHEN regexp_full_match(scheduled, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(scheduled[:19] AS TIMESTAMP) END AS start_date,
       CASE WHEN regexp_full_match(scheduled_end, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(scheduled_end[:19] AS TIMESTAMP) END AS end_date
FROM (SELECT * FROM seasons QUALIFY row_number() OVER (PARTITION BY season_key ORDER BY row_no) = 1)
WHERE coalesce(season_key, season) IS NOT NULL OR coalesce(start_date, end_date) IS NOT NULL
