-- New keys for the constructor names that no team bears.
-- uses: team_dim highest_team_number
SELECT 'ev:team:' || ((SELECT highest FROM highest_team_number) + 10 + row_number() OVER (ORDER BY constructor_id))
           AS team_key,
       constructor_name AS team_name, constructor_id, nullif(nationality, '\N') AS team_nationality
FROM (SELECT * FROM constructors QUALIFY row_number() OVER (PARTITION BY constructor_name ORDER BY constructor_id) = 1)
ANTI JOIN team_dim ON team_dim.team_name = constructor_name
WHERE constructor_name IS NOT NULL
