-- Points by the year in which the season ends.
-- uses: described_facts
SELECT team_name, end_year, sum(points) AS points
FROM described_facts
GROUP BY ALL
