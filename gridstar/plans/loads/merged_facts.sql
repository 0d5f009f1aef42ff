-- uses: fact_merge
SELECT * EXCLUDE origin FROM fact_merge
