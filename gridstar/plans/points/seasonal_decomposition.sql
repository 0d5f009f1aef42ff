-- Classical additive decomposition.
-- uses: regular_series
WITH trended AS (
    SELECT *, if(time_index BETWEEN 7 AND 222,
                 (sum(points) OVER (team ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
                      + sum(points) OVER (team ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 24,
                 NULL) AS trend
    FROM regular_series
    WINDOW team AS (PARTITION BY team_name ORDER BY time_index)
), pattern AS (
    SELECT team_name, month_no, mean - avg(mean) OVER (PARTITION BY team_name) AS seasonal
    FROM (SELECT team_name, month(month_start) AS month_no, avg(points - trend) AS mean FROM trended GROUP BY ALL)
), parts AS (
    SELECT t.*, seasonal, points - trend - seasonal AS remainder
    FROM trended t JOIN pattern p ON p.team_name = t.team_name AND month_no = month(month_start)
)
SELECT * REPLACE (if(abs(trend) < 1e-9, 0, trend) AS trend, if(abs(seasonal) < 1e-9, 0, seasonal) AS seasonal,
                  if(abs(remainder) < 1e-9, 0, remainder) AS remainder)
FROM parts
