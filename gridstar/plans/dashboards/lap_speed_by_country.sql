-- Lowest fastest-lap speed by driver and country.
-- uses: described_facts
SELECT team_name, season, driver_name, country, min(fastest_lap_speed) AS min_lap_speed
FROM described_facts
GROUP BY ALL
