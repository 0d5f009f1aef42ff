-- Each team's first row, and the ten listed teams.
-- uses: highest_team_number
SELECT * FROM (
    SELECT team_key, team_name, team_nationality, team_country_code
    FROM race_teams
    QUALIFY row_number() OVER (PARTITION BY team_key ORDER BY row_no) = 1
)
WHERE coalesce(team_key, team_name, team_nationality, team_country_code) IS NOT NULL
UNION ALL
SELECT 'ev:team:' || ((SELECT highest FROM highest_team_number) + place), team_name, 'Balbevia', 'XAA'
FROM (VALUES (1, 'Aldrevo'), (2, 'Brimwex'), (3, 'Corvalix'), (4, 'Dunmarro'), (5, 'Elstrake'),
             (6, 'Fennivar'), (7, 'Garrowex'), (8, 'Halcyrn'), (9, 'Istrevo'), (10, 'Jorvalle'))
                 listed(place, team_name)
