-- Each row of `raw` with its trimmed key and its valid id, times and coordinates.
parsed AS (
    SELECT
        *,
        trim(unique_key, ' ') AS source_key,
        CASE WHEN regexp_full_match(source_key, '0|[1-9][0-9]*')
            THEN try_cast(source_key AS BIGINT) END AS request_id,
        '(?i)(0[1-9]|1[0-2])/(0[1-9]|[12]\d|3[01])/[1-9]\d{3} (0[1-9]|1[0-2])(:[0-5]\d){2} [AP]M'
            AS date_form,
        coalesce(regexp_full_match(trim(created_date, ' '), date_form), false) AS created_in_form,
        coalesce(regexp_full_match(trim(closed_date, ' '), date_form), false) AS closed_in_form,
        CASE WHEN created_in_form
            THEN try_strptime(trim(created_date, ' '), '%m/%d/%Y %I:%M:%S %p') END AS created_at,
        CASE WHEN closed_in_form
            THEN try_strptime(trim(closed_date, ' '), '%m/%d/%Y %I:%M:%S %p') END AS closed_at,
        CASE
            WHEN coalesce(trim(latitude, ' '), '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(latitude, ' *[+-]?\d{1,3}(\.\d{1,20})? *') THEN 'bad_format'
            WHEN abs(try_cast(latitude AS DECIMAL(23, 20))) > 90 THEN 'out_of_range'
            ELSE 'valid'
        END AS latitude_state,
        CASE
            WHEN coalesce(trim(longitude, ' '), '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(longitude, ' *[+-]?\d{1,3}(\.\d{1,20})? *') THEN 'bad_format'
            WHEN abs(try_cast(longitude AS DECIMAL(23, 20))) > 180 THEN 'out_of_range'
            ELSE 'valid'
        END AS longitude_state,
        CASE WHEN latitude_state = 'valid'
            THEN round(try_cast(latitude AS DECIMAL(23, 20)), 9)::DECIMAL(12, 9) END AS north,
        CASE WHEN longitude_state = 'valid'
            THEN round(try_cast(longitude AS DECIMAL(23, 20)), 9)::DECIMAL(12, 9) END AS east,
        coalesce(trim(unique_key, ' '), '') = '' OR coalesce(trim(agency, ' '), '') = ''
            OR coalesce(trim(agency_name, ' '), '') = '' OR coalesce(trim(problem, ' '), '') = ''
            OR coalesce(trim(created_date, ' '), '') = '' AS lacks_required,
        coalesce(trim(unique_key, ' '), '') <> '' AND request_id IS NULL AS bad_key,
        coalesce(trim(created_date, ' '), '') <> '' AND created_at IS NULL AS bad_created,
        coalesce(trim(closed_date, ' '), '') <> '' AND closed_at IS NULL AS bad_closed,
        latitude_state IN ('bad_format', 'out_of_range') AS bad_latitude,
        longitude_state IN ('bad_format', 'out_of_range') AS bad_longitude
    FROM raw
)
