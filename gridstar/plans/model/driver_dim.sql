-- Each driver's first entry.
SELECT * FROM (
    SELECT driver_key, driver_name, driver_gender, driver_nationality, driver_country_code
    FROM session_entries
    QUALIFY row_number() OVER (PARTITION BY driver_key ORDER BY row_no) = 1
)
WHERE coalesce(driver_key, driver_name, driver_gender, driver_nationality, driver_country_code) IS NOT NULL
