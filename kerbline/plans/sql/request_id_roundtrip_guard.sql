WITH $staged,
judged AS (
    SELECT
        source_key,
        CASE
            WHEN regexp_matches(source_key, '[^0-9]') THEN 'not_digits'
            WHEN try_cast(source_key AS BIGINT) IS NULL THEN 'too_large'
            ELSE 'leading_zero'
        END AS reason
    FROM parsed
    WHERE bad_key
)
SELECT
    source_key,
    if(reason = 'leading_zero', try_cast(source_key AS BIGINT), NULL) AS request_id,
    reason
FROM judged
