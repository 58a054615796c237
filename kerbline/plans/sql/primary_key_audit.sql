WITH declared (table_name, column_name) AS (
    VALUES
        ('agency', 'agency_code'), ('problem_category', 'category_id'),
        ('incident_location', 'location_id'), ('service_request', 'request_id'),
        ('staging_request', 'unique_key')
),
keys (table_name, key) AS (
    SELECT 'agency', upper(strip_accents(rtrim(agency_code, ' '))) FROM agency
    UNION ALL SELECT 'problem_category', category_id::VARCHAR FROM problem_category
    UNION ALL SELECT 'incident_location', location_id::VARCHAR FROM incident_location
    UNION ALL SELECT 'service_request', request_id::VARCHAR FROM service_request
    UNION ALL SELECT 'staging_request', nullif(trim(unique_key, ' '), '') FROM staging_request
),
counted AS (SELECT table_name, key, count(*) AS n FROM keys GROUP BY ALL)
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
    count(key) FILTER (n > 1) AS duplicate_keys,
    null_keys = 0 AND duplicate_keys = 0 AS holds
FROM declared LEFT JOIN counted USING (table_name)
GROUP BY table_name, column_name
