-- The driver sheets for the default choice.
-- uses: driver_kpi monthly_best_finish lap_speed_by_country
WITH sheets(team_name, season, sheet, driver_name, member, measure, measure_value) AS (
    SELECT team_name, season, 'driver_kpi', driver_name, driver_nationality,
           unnest(['total_points', 'avg_finish', 'avg_grid', 'avg_pitstops', 'max_lap_speed', 'speed_rank']),
           unnest([total_points, avg_finish, avg_grid, avg_pitstops, max_lap_speed, speed_rank])
    FROM driver_kpi
    UNION ALL
    SELECT team_name, season, 'monthly_best_finish', driver_name, race_month::VARCHAR, 'best_finish', best_finish
    FROM monthly_best_finish
    UNION ALL
    SELECT team_name, season, 'lap_speed_by_country', driver_name, country, 'min_lap_speed', min_lap_speed
    FROM lap_speed_by_country
)
SELECT sheet, driver_name, member, measure, measure_value
FROM sheets
WHERE team_name = 'Zorvane Works' AND season = 'Season 2021'
