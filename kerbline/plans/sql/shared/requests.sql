-- The stored requests with their matched agency code and their minutes to close.
requests AS (
    SELECT
        *,
        upper(strip_accents(rtrim(agency_code, ' '))) AS agency_key,
        if(closed_date >= created_date, date_sub('minute', created_date, closed_date), NULL)
            AS minutes
    FROM service_request
),
agencies AS (SELECT *, upper(strip_accents(rtrim(agency_code, ' '))) AS agency_key FROM agency),
handled AS (
    SELECT requests.* EXCLUDE (agency_code), agencies.agency_code, agency_name
    FROM requests JOIN agencies USING (agency_key)
)
