-- Every team in each of the 228 months.
-- uses: corrected_monthly_points
WITH spine AS (
    SELECT team_name, time_index::INTEGER AS time_index,
           (DATE '2005-01-01' + to_months(time_index::INTEGER - 1))::DATE AS month_start
    FROM (SELECT team_name, unnest(generate_series(1, 228)) AS time_index
          FROM (SELECT DISTINCT team_name FROM corrected_monthly_points))
)
SELECT team_name, time_index, month_start, coalesce(sum(points), 0) AS points
FROM spine LEFT JOIN corrected_monthly_points USING (team_name, month_start)
GROUP BY ALL
