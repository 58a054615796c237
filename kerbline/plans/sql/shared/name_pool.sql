-- The stored pairs of agency code and name, and one pair per staged row that has both.
name_pool AS (
    SELECT
        *,
        upper(strip_accents(rtrim(code, ' '))) AS code_key,
        if(code_key = 'DHS', 'Department of Homeless Services', given_name) AS name,
        upper(strip_accents(rtrim(name, ' '))) AS name_key
    FROM (
        SELECT agency_code AS code, agency_name AS given_name, true AS is_stored FROM agency
        UNION ALL
        SELECT trim(agency, ' '), trim(agency_name, ' '), false
        FROM staging_request
        WHERE trim(agency, ' ') <> '' AND trim(agency_name, ' ') <> ''
    )
)
