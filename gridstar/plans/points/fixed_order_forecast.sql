-- Next year from a line of each yearly change on the one before.
-- uses: regular_series
WITH changes AS (
    SELECT *, points - lag(points, 12) OVER w AS z, lag(points, 12) OVER w - lag(points, 24) OVER w AS earlier
    FROM regular_series
    WINDOW w AS (PARTITION BY team_name ORDER BY time_index)
), fits AS (
    SELECT team_name, if(min(earlier) = max(earlier), 0, regr_slope(z, earlier)) AS phi,
           if(min(earlier) = max(earlier), avg(z), regr_intercept(z, earlier)) AS c
    FROM changes
    WHERE time_index >= 25
    GROUP BY team_name
)
SELECT team_name, time_index - 216 AS step, make_date(2024, step, 1) AS month_start,
       if(abs(points + c + phi * z) < 1e-9, 0, points + c + phi * z) AS raw_forecast,
       if(step <= 2, 0, raw_forecast) AS forecast
FROM changes JOIN fits USING (team_name)
WHERE time_index > 216
