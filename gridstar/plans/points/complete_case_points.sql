-- Monthly points of all rows, and of the complete rows alone.
-- uses: monthly_team_points complete_star_rows
SELECT team_name, month_start, points, coalesce(kept, 0) AS complete_points, points - complete_points AS lost_points
FROM monthly_team_points
LEFT JOIN (
    SELECT team_name, date_trunc('month', scheduled_start)::DATE AS month_start, sum(points) AS kept
    FROM complete_star_rows
    GROUP BY ALL
) USING (team_name, month_start)
