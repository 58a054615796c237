WITH
$name_pool
SELECT
    coalesce(min(stored.code), min(pool.code)) AS agency_code,
    count(DISTINCT pool.name_key) AS name_count,
    min(stored.name) AS stored_name,
    count(*) FILTER (pool.name_key IS DISTINCT FROM stored.name_key) AS conflicting_rows
FROM name_pool AS pool
LEFT JOIN (FROM name_pool WHERE is_stored) AS stored USING (code_key)
GROUP BY code_key
HAVING name_count > 1
