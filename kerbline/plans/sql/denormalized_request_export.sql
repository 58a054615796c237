WITH $requests
SELECT
    request_id, requests.agency_code, agency_name, problem, problem_detail,
    incident_address, city, borough, incident_zip, latitude, longitude,
    created_date, closed_date, status, submission_channel, location_type, resolution_description,
    minutes AS minutes_to_close,
    year(created_date)::INT AS request_year
FROM requests
LEFT JOIN agencies USING (agency_key)
LEFT JOIN problem_category USING (category_id)
LEFT JOIN incident_location USING (location_id)
