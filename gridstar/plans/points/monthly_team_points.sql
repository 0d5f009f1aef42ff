-- Points per team and calendar month.
-- uses: star_join
SELECT team_name, date_trunc('month', scheduled_start)::DATE AS month_start, count(*) AS fact_rows,
       coalesce(sum(points), 0) AS points
FROM star_join
WHERE team_name IS NOT NULL AND scheduled_start IS NOT NULL
GROUP BY ALL
