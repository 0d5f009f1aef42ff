-- Seasonal strength, then KPSS tests of the series and its first difference. Each has three lags.
-- uses: seasonal_decomposition regular_series
WITH strengths AS (
    SELECT team_name,
           if(var_samp(seasonal + remainder) < 1e-12, 0,
              greatest(0, 1 - var_samp(remainder) / var_samp(seasonal + remainder))) AS seasonal_strength
    FROM seasonal_decomposition
    GROUP BY team_name
), levels AS (
    SELECT team_name, time_index,
           points - if(seasonal_strength > 0.64, lag(points, 12) OVER (PARTITION BY team_name ORDER BY time_index), 0)
               AS x
    FROM regular_series JOIN strengths USING (team_name)
), tested AS (
    SELECT team_name, 0 AS diffs, time_index, x FROM levels
    UNION ALL
    SELECT team_name, 1, time_index, x - lag(x) OVER (PARTITION BY team_name ORDER BY time_index) FROM levels
), deviations AS (
    SELECT *, x - avg(x) OVER (PARTITION BY team_name, diffs) AS e FROM tested WHERE x IS NOT NULL
), terms AS (
    SELECT *, sum(e) OVER w AS running,
           e * (e + 1.5 * lag(e, 1, 0) OVER w + lag(e, 2, 0) OVER w + 0.5 * lag(e, 3, 0) OVER w) AS spread
    FROM deviations
    WINDOW w AS (PARTITION BY team_name, diffs ORDER BY time_index)
), scores AS (
    SELECT team_name, diffs, if(min(x) = max(x), 0, sum(running * running) / count(*) / sum(spread)) AS kpss
    FROM terms
    GROUP BY team_name, diffs
)
SELECT team_name, seasonal_strength, (seasonal_strength > 0.64)::INTEGER AS seasonal_diffs,
       max(kpss) FILTER (diffs = 0) AS kpss_statistic, coalesce(min(diffs) FILTER (kpss <= 0.463), 2) AS ordinary_diffs
FROM strengths JOIN scores USING (team_name)
GROUP BY team_name, seasonal_strength
