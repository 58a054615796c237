WITH points AS (
    SELECT *, upper(strip_accents(trim(incident_zip, ' '))) AS zip_key
    FROM incident_location
    WHERE zip_key <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
),
medians AS (
    SELECT
        zip_key,
        list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS median_latitude,
        list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS median_longitude
    FROM points
    GROUP BY zip_key
    HAVING count(*) >= 3
)
SELECT location_id, incident_zip, latitude, longitude, median_latitude, median_longitude
FROM points JOIN medians USING (zip_key)
WHERE abs(latitude - median_latitude) > 0.05 OR abs(longitude - median_longitude) > 0.05
