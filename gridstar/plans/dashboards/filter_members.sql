-- The drop-downs' members with their numbers of facts.
-- uses: described_facts team_dim season_dim
WITH members(filter_name, member, fact) AS (
    SELECT 'team', team_name, 1 FROM described_facts
    UNION ALL SELECT 'team', team_name, NULL FROM team_dim
    UNION ALL SELECT 'season', season, 1 FROM described_facts
    UNION ALL SELECT 'season', season, NULL FROM season_dim
)
SELECT filter_name, member, count(fact) AS fact_rows FROM members GROUP BY ALL
