WITH $requests
SELECT agency_code, agency_name, count(*) AS total_requests
FROM handled
GROUP BY ALL
ORDER BY total_requests DESC, agency_code
