WITH
$name_pool
SELECT
    code AS agency_code,
    name AS agency_name,
    if(name = given_name, 'unchanged', 'updated') AS outcome
FROM name_pool
WHERE is_stored
UNION ALL
SELECT min(code), min(name), 'inserted'
FROM name_pool
GROUP BY code_key
HAVING NOT bool_or(is_stored) AND count(DISTINCT name_key) = 1
