WITH $staged,
$judged
SELECT
    unique_key, created_date, closed_date, agency, agency_name, problem, problem_detail,
    location_type, incident_zip, incident_address, city, status, resolution_description,
    borough, channel_type, latitude, longitude,
    reasons
FROM judged
WHERE reasons <> ''
