WITH RECURSIVE keyed AS (
    SELECT
        *,
        nullif(upper(strip_accents(rtrim(incident_address, ' '))), '') AS address_key,
        nullif(upper(strip_accents(rtrim(incident_zip, ' '))), '') AS zip_key
    FROM incident_location
),
links (here, there) AS (
    SELECT a.location_id, b.location_id FROM keyed AS a JOIN keyed AS b USING (address_key, zip_key)
    UNION
    SELECT a.location_id, b.location_id FROM keyed AS a JOIN keyed AS b USING (latitude, longitude)
),
reached (location_id, other) AS (
    SELECT location_id, location_id FROM keyed
    UNION
    SELECT location_id, there FROM reached JOIN links ON here = other
)
SELECT location_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY location_id
