WITH keys AS (
    SELECT trim(unique_key, ' ') AS key, regexp_full_match(key, '[0-9]+') AS is_digits
    FROM staging_request
    WHERE unique_key IS NOT NULL
)
SELECT
    length(key)::INT AS id_length,
    count(*) AS staged_rows,
    count(*) FILTER (NOT is_digits) AS nondigit_ids,
    min(key) FILTER (is_digits) AS first_key,
    max(key) FILTER (is_digits) AS last_key
FROM keys
GROUP BY 1
