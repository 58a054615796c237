WITH converted AS (
    SELECT
        *,
        '(?i) *\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2])(:[0-5]?\d){2} [AP]M *' AS date_form,
        ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number_form,
        [
            CASE WHEN regexp_full_match(x, date_form) AND x NOT LIKE '%/0000 %'
                THEN try_strptime(trim(x, ' '), '%m/%d/%Y %I:%M:%S %p') END
            FOR x IN [created_date, closed_date]
        ] AS times,
        [
            CASE WHEN regexp_full_match(x, number_form)
                THEN try_cast(round(try_cast(x AS DECIMAL(38, 30)), 9) AS DECIMAL(12, 9)) END
            FOR x IN [latitude, longitude]
        ] AS point
    FROM staging_request
)
SELECT
    trim(unique_key, ' ') AS source_key,
    if(regexp_full_match(source_key, '[0-9]+'), try_cast(source_key AS BIGINT), NULL) AS request_id,
    trim(agency, ' ') AS agency_code,
    if(
        upper(strip_accents(trim(agency, ' '))) = 'DHS',
        'Department of Homeless Services',
        trim(agency_name, ' ')
    ) AS agency_name,
    trim(problem, ' ') AS problem,
    nullif(trim(problem_detail, ' '), '') AS problem_detail,
    nullif(trim(incident_address, ' '), '') AS incident_address,
    nullif(trim(city, ' '), '') AS city,
    nullif(trim(borough, ' '), '') AS borough,
    nullif(trim(incident_zip, ' '), '') AS incident_zip,
    point[1] AS latitude,
    point[2] AS longitude,
    times[1] AS created_date,
    times[2] AS closed_date,
    nullif(trim(status, ' '), '') AS status,
    nullif(trim(channel_type, ' '), '') AS submission_channel,
    nullif(trim(location_type, ' '), '') AS location_type,
    nullif(trim(resolution_description, ' '), '') AS resolution_description,
    request_id IS NULL OR times[1] IS NULL
        OR (times[2] IS NULL AND coalesce(trim(converted.closed_date, ' '), '') <> '')
        OR (point[1] IS NULL AND coalesce(trim(converted.latitude, ' '), '') <> '')
        OR (point[2] IS NULL AND coalesce(trim(converted.longitude, ' '), '') <> '')
        AS conversion_failed
FROM converted
