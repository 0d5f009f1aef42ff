-- Facts without a member, and members without a fact.
-- uses: driver_dim team_dim race_event_dim season_dim venue_dim
WITH met AS (
    SELECT 'driver_dim' AS dimension, f.driver_key AS fact_key, d.driver_key AS member_key, performance_key, points
    FROM stored_facts f FULL JOIN driver_dim d ON d.driver_key = f.driver_key
    UNION ALL
    SELECT 'team_dim' AS dimension, f.team_key AS fact_key, d.team_key AS member_key, performance_key, points
    FROM stored_facts f FULL JOIN team_dim d ON d.team_key = f.team_key
    UNION ALL
    SELECT 'race_event_dim' AS dimension, f.race_key AS fact_key, d.race_key AS member_key, performance_key, points
    FROM stored_facts f FULL JOIN race_event_dim d ON d.race_key = f.race_key
    UNION ALL
    SELECT 'season_dim' AS dimension, f.season_key AS fact_key, d.season_key AS member_key, performance_key, points
    FROM stored_facts f FULL JOIN season_dim d ON d.season_key = f.season_key
    UNION ALL
    SELECT 'venue_dim' AS dimension, f.venue_key AS fact_key, d.venue_key AS member_key, performance_key, points
    FROM stored_facts f FULL JOIN venue_dim d ON d.venue_key = f.venue_key
)
SELECT dimension,
       count(performance_key) FILTER (fact_key IS NULL) AS null_rows,
       count(fact_key) FILTER (member_key IS NULL) AS orphan_rows,
       count(DISTINCT fact_key) FILTER (member_key IS NULL) AS orphan_keys,
       count(*) FILTER (fact_key = member_key) AS matched_rows,
       coalesce(sum(if(points::VARCHAR LIKE '%nan', NULL, points)) FILTER (member_key IS NULL), 0) AS lost_points,
       count(member_key) FILTER (fact_key IS NULL) AS unused_members
FROM met
GROUP BY dimension
