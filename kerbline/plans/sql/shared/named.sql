$judged,
-- The judged rows and the stored agencies, with their matched code and standardized name.
named AS (
    SELECT
        *,
        upper(strip_accents(trim(agency, ' '))) AS code_key,
        if(code_key = 'DHS', '', upper(strip_accents(trim(agency_name, ' ')))) AS name_key
    FROM judged
),
stored_names AS (
    SELECT
        upper(strip_accents(rtrim(agency_code, ' '))) AS code_key,
        if(code_key = 'DHS', '', upper(strip_accents(rtrim(agency_name, ' ')))) AS name_key
    FROM agency
)
