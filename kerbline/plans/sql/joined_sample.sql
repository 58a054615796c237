WITH $requests
SELECT request_id, agency_name, problem, problem_detail, borough, city, created_date, status
FROM (FROM requests ORDER BY request_id LIMIT 10)
LEFT JOIN agencies USING (agency_key)
LEFT JOIN problem_category USING (category_id)
LEFT JOIN incident_location USING (location_id)
ORDER BY request_id
