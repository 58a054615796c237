SELECT year(created_date)::INT AS request_year, count(*) AS total_requests
FROM service_request
GROUP BY ALL
ORDER BY ALL
