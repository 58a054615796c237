WITH hashed AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS hex_digest,
           row_number() OVER same_payload = 1 AS is_first,
           first_value(page_id) OVER same_payload AS first_page
    FROM pages
    WINDOW same_payload AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
)
SELECT page_id,
       payload_bytes,
       -- Every five hexadecimal digits are four digits of base 32.
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                  ((('0x' || substr(hex_digest, n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5)) & 31) + 1, 1)
           FOR n IN range(32)
       ], '') AS payload_digest,
       CASE WHEN is_first THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN NOT is_first THEN first_page END AS refers_to
FROM hashed
