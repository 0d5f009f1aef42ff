-- Key figures per driver, ranked by mean speed.
-- uses: described_facts
SELECT team_name, season, driver_name, driver_nationality,
       sum(points) AS total_points, avg(final_position) AS avg_finish,
       avg(grid_position) AS avg_grid, avg(pitstop_count) AS avg_pitstops, max(fastest_lap_speed) AS max_lap_speed,
       row_number() OVER (
           PARTITION BY team_name, season
           ORDER BY round(avg(fastest_lap_speed), 9) DESC NULLS LAST, driver_name NULLS LAST,
           driver_nationality NULLS LAST
       )::INTEGER AS speed_rank
FROM described_facts
GROUP BY team_name, season, driver_name, driver_nationality
