WITH $requests
SELECT request_id, agency_name, problem, problem_detail, borough, created_date, status
FROM (FROM handled JOIN problem_category USING (category_id) ORDER BY request_id LIMIT 10)
LEFT JOIN incident_location USING (location_id)
ORDER BY request_id
