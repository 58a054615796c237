WITH
$placed
SELECT
    borough,
    row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, location_id)::INT
        AS place_in_borough,
    location_id,
    incident_address,
    count(*) AS total_requests,
    count(DISTINCT category_id) AS categories,
    max(created_date) AS last_created_date
FROM placed JOIN service_request USING (location_id)
WHERE borough IS NOT NULL AND trim(incident_address, ' ') <> ''
GROUP BY borough, location_id, incident_address
QUALIFY place_in_borough <= 10
