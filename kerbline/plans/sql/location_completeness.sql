SELECT
    coalesce(trim(incident_address, ' '), '') <> '' AS has_address,
    coalesce(trim(city, ' '), '') <> '' AS has_city,
    coalesce(trim(borough, ' '), '') <> '' AS has_borough,
    coalesce(trim(incident_zip, ' '), '') <> '' AS has_zip,
    latitude IS NOT NULL AND longitude IS NOT NULL AS has_coordinates,
    count(DISTINCT location_id) AS locations,
    count(*) FILTER (request_id IS NULL) AS unused_locations,
    count(request_id) AS total_requests
FROM incident_location LEFT JOIN service_request USING (location_id)
GROUP BY ALL
