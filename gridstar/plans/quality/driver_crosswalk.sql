-- People as the transitive closure of linked keys and ids.
-- uses: linked_entries
WITH RECURSIVE ties AS (
    SELECT DISTINCT driver_key, driver_id FROM linked_entries WHERE driver_key IS NOT NULL AND driver_id IS NOT NULL
), reached(driver_key, driver_id) AS (
    SELECT * FROM ties
    UNION
    SELECT reached.driver_key, far.driver_id
    FROM reached JOIN ties near ON near.driver_id = reached.driver_id JOIN ties far ON far.driver_key = near.driver_key
)
SELECT driver_key, person_id, count(*) OVER (PARTITION BY person_id) AS key_count, id_count
FROM (SELECT driver_key, min(driver_id) AS person_id, count(*) AS id_count FROM reached GROUP BY driver_key)
