-- The locations with their borough if it is one of the five, else null.
placed AS (
    SELECT incident_location.* REPLACE (named.name AS borough)
    FROM incident_location
    LEFT JOIN unnest(['BROOKLYN', 'QUEENS', 'BRONX', 'MANHATTAN', 'STATEN ISLAND']) AS named (name)
        ON named.name = upper(strip_accents(rtrim(borough, ' ')))
)
