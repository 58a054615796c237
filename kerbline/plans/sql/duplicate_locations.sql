SELECT
    location_id AS first_location_id,
    * EXCLUDE (location_id),
    count(*) OVER same_place AS duplicate_count
FROM incident_location
WINDOW same_place AS (
    PARTITION BY latitude, longitude, [
        upper(strip_accents(rtrim(x, ' '))) FOR x IN [incident_address, city, borough, incident_zip]
    ]
)
QUALIFY duplicate_count > 1 AND location_id = min(location_id) OVER same_place
ORDER BY duplicate_count DESC, location_id
LIMIT 10
