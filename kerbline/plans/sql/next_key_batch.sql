WITH $saved
SELECT
    trim(unique_key, ' ') AS source_key,
    dense_rank() OVER (ORDER BY source_key) AS key_position,
    unique_key, created_date, closed_date, agency, agency_name, problem, problem_detail,
    location_type, incident_zip, incident_address, city, status, resolution_description,
    borough, channel_type, latitude, longitude
FROM staging_request
WHERE source_key > (SELECT saved_key FROM saved)
QUALIFY key_position <= 50000
