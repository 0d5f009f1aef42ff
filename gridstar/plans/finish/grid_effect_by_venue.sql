-- The grid line of each venue.
-- uses: complete_star_rows
SELECT venue_key, venue_name, row_count, if(abs(intercept) < 1e-9, 0, intercept) AS intercept,
       if(abs(slope) < 1e-9, 0, slope) AS slope, if(abs(r2) < 1e-9, 0, r2) AS r2
FROM (
    SELECT venue_key, venue_name, count(*) AS row_count,
           if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
           if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
           if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r2
    FROM (SELECT *, grid_position AS x, final_position AS y FROM complete_star_rows)
    GROUP BY venue_key, venue_name
)
