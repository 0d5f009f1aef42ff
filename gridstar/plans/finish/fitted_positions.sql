-- Each complete row on both lines.
-- uses: complete_star_rows grid_pitstop_fits
SELECT performance_key, final_position, grid_position, pitstop_count,
       (SELECT intercept + slope * grid_position FROM grid_pitstop_fits WHERE predictor = 'grid_position')
           AS fitted_by_grid,
       (SELECT intercept + slope * pitstop_count FROM grid_pitstop_fits WHERE predictor = 'pitstop_count')
           AS fitted_by_pitstops
FROM complete_star_rows
