-- Each venue's first row.
SELECT * FROM (
    SELECT venue_key, venue_name, city, country, country_code,
           if(venue_length::VARCHAR LIKE '%nan', NULL, venue_length) AS venue_length,
           curves_left, curves_right, coordinates, laps AS venue_laps
    FROM race_venues
    QUALIFY row_number() OVER (PARTITION BY venue_key ORDER BY row_no) = 1
)
WHERE coalesce(venue_key, venue_name, city, country, country_code, coordinates) IS NOT NULL
   OR coalesce(venue_length, curves_left, curves_right, venue_laps) IS NOT NULL
