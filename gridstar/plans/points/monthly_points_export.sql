-- The regular series as exported.
-- uses: regular_series
SELECT team_name, strftime(month_start, '%Y-%m') AS year_month, points FROM regular_series
