-- The driver KPIs as measure rows.
-- uses: driver_kpi
SELECT team_name, season, driver_name, driver_nationality, speed_rank,
       unnest(['Total Points', 'Average Race Position', 'Average Grid Position', 'Average Pitstop Count',
               'Highest Lap Speed']) AS measure_name,
       unnest([1, 2, 3, 4, 5]) AS measure_order,
       unnest([total_points, avg_finish, avg_grid, avg_pitstops, max_lap_speed]) AS measure_value
FROM driver_kpi
