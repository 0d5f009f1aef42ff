-- Points by the venue's country.
-- uses: described_facts
SELECT team_name, season, country, sum(points) AS points
FROM described_facts
GROUP BY ALL
