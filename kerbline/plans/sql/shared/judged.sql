-- Each parsed row with the names of the checks that it fails.
judged AS (
    SELECT
        *,
        concat_ws(
            ',',
            CASE WHEN lacks_required THEN 'missing_required' END,
            CASE WHEN bad_key THEN 'invalid_key' END,
            CASE WHEN source_key <> '' AND count(*) OVER (PARTITION BY source_key) > 1
                THEN 'repeated_key' END,
            CASE WHEN bad_created THEN 'invalid_created_date' END,
            CASE WHEN bad_closed THEN 'invalid_closed_date' END,
            CASE WHEN bad_latitude THEN 'invalid_latitude' END,
            CASE WHEN bad_longitude THEN 'invalid_longitude' END,
            CASE WHEN list_max([length(trim(x, ' ')) FOR x IN [agency, incident_zip]]) > 20
                OR list_max([
                    length(trim(x, ' ')) FOR x IN [city, borough, status, channel_type]
                ]) > 100
                OR list_max([
                    length(trim(x, ' '))
                    FOR x IN [agency_name, problem, problem_detail, incident_address, location_type]
                ]) > 255
                OR strlen(trim(resolution_description, ' ')) > 65535
                THEN 'too_long' END
        ) AS reasons
    FROM parsed
)
