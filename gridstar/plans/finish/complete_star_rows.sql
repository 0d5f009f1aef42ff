-- The joined star's rows without any null.
-- uses: star_join
SELECT * FROM star_join WHERE COLUMNS(*) IS NOT NULL
