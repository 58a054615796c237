WITH $requests,
placed AS (
    SELECT
        year(created_date)::INT AS request_year,
        upper(strip_accents(trim(agency_code, ' '))) AS agency_code,
        coalesce(nullif(upper(strip_accents(trim(borough, ' '))), ''), 'UNKNOWN') AS borough,
        minutes
    FROM requests LEFT JOIN incident_location USING (location_id)
)
SELECT
    request_year,
    agency_code,
    borough,
    count(*) AS total_requests,
    count(minutes) AS closed_requests,
    sum(minutes) / (60 * count(minutes)) AS avg_hours_to_close
FROM placed
GROUP BY CUBE (request_year, agency_code, borough)
