raw AS (FROM staging_request),
$parsed
