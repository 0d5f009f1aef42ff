-- The stored facts after a merge by race.
-- uses: fact_build
SELECT *, 'stored' AS origin FROM stored_facts ANTI JOIN fact_build USING (race_key)
UNION ALL
SELECT *, 'loaded' FROM fact_build WHERE race_key IS NOT NULL
