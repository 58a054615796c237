SELECT min(trim(agency_name, ' ')) AS agency_name, count(*) AS requests
FROM staging_request
WHERE upper(strip_accents(trim(agency, ' '))) = 'DHS'
GROUP BY upper(strip_accents(trim(staging_request.agency_name, ' ')))
