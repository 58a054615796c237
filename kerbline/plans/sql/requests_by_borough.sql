WITH placed AS (
    SELECT coalesce(borough, 'Unknown') AS spelling
    FROM service_request LEFT JOIN incident_location USING (location_id)
)
SELECT min(spelling) AS borough, count(*) AS total_requests
FROM placed
GROUP BY upper(strip_accents(rtrim(spelling, ' ')))
ORDER BY total_requests DESC, borough
