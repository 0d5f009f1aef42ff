-- Exact counts per season.
-- uses: described_facts
SELECT season, count(*) AS fact_rows, count(DISTINCT total_race_time) AS distinct_times,
       count(DISTINCT driver_key) FILTER (driver_key IN (SELECT driver_key FROM driver_dim)) AS driver_count,
       count(DISTINCT team_key) FILTER (team_key IN (SELECT team_key FROM team_dim)) AS team_count,
       count(DISTINCT race_key) FILTER (race_key IN (SELECT race_key FROM race_event_dim)) AS race_count,
       count(DISTINCT venue_key) FILTER (venue_key IN (SELECT venue_key FROM venue_dim)) AS venue_count,
       count(DISTINCT season_key) FILTER (season_key IN (SELECT season_key FROM season_dim)) AS season_count
FROM described_facts
GROUP BY season
