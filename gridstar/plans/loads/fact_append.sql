-- Rows and points per season after an append.
-- uses: fact_build
SELECT season_key, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after, sum(if(points::VARCHAR LIKE '%nan', NULL, points)) AS points_after
FROM (SELECT *, false AS added FROM stored_facts UNION ALL SELECT *, true FROM fact_build)
GROUP BY season_key
