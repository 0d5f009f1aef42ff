-- Finishing position on one predictor at a time.
-- uses: complete_star_rows
SELECT predictor, count(x) AS row_count,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r2
FROM (VALUES ('grid_position'), ('pitstop_count')) predictors(predictor)
LEFT JOIN (
    SELECT unnest(['grid_position', 'pitstop_count']) AS predictor, unnest([grid_position, pitstop_count]) AS x,
           final_position AS y
    FROM complete_star_rows
) USING (predictor)
GROUP BY predictor
