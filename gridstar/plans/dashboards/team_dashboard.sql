-- The team sheets for the default choice.
-- uses: team_points_by_year team_kpi points_by_month points_by_country
WITH sheets(team_name, season, sheet, member, measure, measure_value) AS (
    SELECT team_name, NULL, 'team_points_by_year', end_year::VARCHAR, 'points', points FROM team_points_by_year
    UNION ALL
    SELECT team_name, season, 'team_kpi', NULL, unnest(['total_points', 'avg_finish', 'avg_grid', 'avg_pitstops']),
           unnest([total_points, avg_finish, avg_grid, avg_pitstops])
    FROM team_kpi
    UNION ALL SELECT team_name, season, 'points_by_month', race_month::VARCHAR, 'points', points FROM points_by_month
    UNION ALL SELECT team_name, season, 'points_by_country', country, 'points', points FROM points_by_country
)
SELECT sheet, member, measure, measure_value
FROM sheets
WHERE team_name = 'Zorvane Works' AND (season = 'Season 2019' OR sheet = 'team_points_by_year')
