-- The largest number in any team key of the event feed.
SELECT coalesce(max(try_cast(digits AS BIGINT)), 0) AS highest
FROM (SELECT regexp_extract(team_key, '[0-9]+') AS digits FROM race_teams)
WHERE length(digits) BETWEEN 1 AND 18
