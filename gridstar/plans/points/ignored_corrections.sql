-- Corrections without a team or a valid month.
SELECT *, if(team_name IS NULL, 'no_team', 'bad_month') AS reason
FROM points_corrections
WHERE team_name IS NULL OR regexp_full_match(points_month, '\d{4}-(0[1-9]|1[0-2])') IS NOT TRUE
