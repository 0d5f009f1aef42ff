-- The team KPIs as measure rows.
-- uses: team_kpi
SELECT team_name, season,
       unnest(['Total Points', 'Average Race Position', 'Average Grid Position', 'Average Pitstop Count'])
           AS measure_name,
       unnest([1, 2, 3, 4]) AS measure_order,
       unnest([total_points, avg_finish, avg_grid, avg_pitstops]) AS measure_value
FROM team_kpi
