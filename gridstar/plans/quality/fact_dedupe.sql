-- Each different stored fact with its number of copies.
SELECT *, count(*) AS copies FROM stored_facts GROUP BY ALL
