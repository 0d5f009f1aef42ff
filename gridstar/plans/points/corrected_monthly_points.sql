-- Monthly points without the incomplete years, and the usable corrections.
-- uses: monthly_team_points
SELECT team_name, month_start, 'facts' AS origin, points
FROM monthly_team_points
WHERE year(month_start) NOT IN (2007, 2021)
UNION ALL
SELECT team_name, try_cast(points_month || '-01' AS DATE), 'corrections',
       coalesce(sum(if(points::VARCHAR LIKE '%nan', NULL, points)), 0)
FROM points_corrections
WHERE team_name IS NOT NULL AND regexp_full_match(points_month, '\d{4}-(0[1-9]|1[0-2])')
GROUP BY team_name, points_month
