WITH $requests
SELECT agency_code, agency_name, count(*) AS total_requests
FROM handled
GROUP BY ALL
HAVING total_requests > (SELECT count(*) / count(DISTINCT agency_key) FROM requests)
ORDER BY total_requests DESC, agency_code
