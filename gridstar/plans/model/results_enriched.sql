-- Results with constructor, driver name and the teams of the constructor's name.
-- uses: team_dim
SELECT row_no AS result_row_no, team_key, race_id, driver_id, constructor_id, constructor_name,
       surname || ', ' || forename AS driver_name
FROM race_results
LEFT JOIN constructors USING (constructor_id)
LEFT JOIN drivers USING (driver_id)
LEFT JOIN team_dim ON team_name = constructor_name
