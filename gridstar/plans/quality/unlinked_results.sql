-- Results that no entry links to.
-- uses: linked_entries results_enriched
SELECT result_row_no, r.race_id, r.driver_id, driver_name, if(points::VARCHAR LIKE '%nan', NULL, points) AS points,
       CASE WHEN NOT EXISTS (SELECT 1 FROM linked_entries l WHERE l.race_id = r.race_id) THEN 'race_unmatched'
            WHEN driver_name IS NULL THEN 'no_name'
            ELSE 'name_unmatched' END AS reason
FROM race_results r
JOIN (SELECT DISTINCT result_row_no, driver_name FROM results_enriched) ON result_row_no = row_no
WHERE NOT EXISTS (SELECT 1 FROM linked_entries l WHERE l.result_row_no = r.row_no)
