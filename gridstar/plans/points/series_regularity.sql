-- Gaps and doubled months per team.
-- uses: corrected_monthly_points
SELECT team_name, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INTEGER AS months_present,
       (date_diff('month', first_month, last_month) + 1 - months_present)::INTEGER AS months_missing,
       coalesce(max(date_diff('month', previous, month_start) - 1), 0)::INTEGER AS longest_gap,
       (count(*) FILTER (copies > 1))::INTEGER AS months_doubled,
       months_missing = 0 AND months_doubled = 0 AS is_regular
FROM (
    SELECT team_name, month_start, count(*) AS copies,
           lag(month_start) OVER (PARTITION BY team_name ORDER BY month_start) AS previous
    FROM corrected_monthly_points
    GROUP BY team_name, month_start
)
GROUP BY team_name
