-- Pairwise-complete Pearson correlations.
-- uses: star_join
SELECT column_a, column_b, count(a + b) AS pair_rows, nullif(corr(a, b), 'NaN') AS correlation
FROM (
    SELECT column_a, a, unnest(names) AS column_b, unnest(readings) AS b
    FROM (
        SELECT *, unnest(names) AS column_a, unnest(readings) AS a
        FROM (SELECT ['humidity', 'pitstop_count', 'track_temperature'] AS names,
                     [humidity, pitstop_count, track_temperature] AS readings
              FROM star_join)
    )
)
GROUP BY ALL
