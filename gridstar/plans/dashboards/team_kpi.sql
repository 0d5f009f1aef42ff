-- Key figures per team and season.
-- uses: described_facts
SELECT team_name, season, sum(points) AS total_points, avg(final_position) AS avg_finish,
       avg(grid_position) AS avg_grid, avg(pitstop_count) AS avg_pitstops
FROM described_facts
GROUP BY ALL
