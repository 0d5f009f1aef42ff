-- Points by month of the year.
-- uses: described_facts
SELECT team_name, season, race_month, sum(points) AS points
FROM described_facts
GROUP BY ALL
