-- Open entries and results whose folded names are equal.
-- uses: linked_entries unlinked_results
WITH folded AS (
    SELECT driver_name,
           array_to_string(list_sort(regexp_extract_all(lower(strip_accents(driver_name)), '\pL+')), ' ') AS folded_name
    FROM (SELECT driver_name FROM linked_entries UNION SELECT driver_name FROM unlinked_results)
)
SELECT DISTINCT e.entry_row_no, r.result_row_no, race_id, e.driver_name AS entry_name, r.driver_name AS result_name,
       folded_name
FROM (SELECT * FROM linked_entries JOIN folded USING (driver_name) WHERE result_row_no IS NULL) e
JOIN (SELECT * FROM unlinked_results JOIN folded USING (driver_name)) r USING (race_id, folded_name)
WHERE folded_name != ''
