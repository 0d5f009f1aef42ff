-- The team KPIs after a merge.
-- uses: fact_merge team_dim season_dim
SELECT team_name, season, sum(if(points::VARCHAR LIKE '%nan', NULL, points)) AS total_points,
       avg(final_position) AS avg_finish,
       avg(grid_position) AS avg_grid, avg(pitstop_count) AS avg_pitstops,
       count(*) FILTER (origin = 'loaded') AS loaded_rows
FROM fact_merge LEFT JOIN team_dim USING (team_key) LEFT JOIN season_dim USING (season_key)
GROUP BY ALL
