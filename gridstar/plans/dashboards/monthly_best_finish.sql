-- Best finish by driver and month of the year.
-- uses: described_facts
SELECT team_name, season, driver_name, race_month, min(final_position) AS best_finish
FROM described_facts
WHERE driver_name IS NOT NULL
GROUP BY ALL
