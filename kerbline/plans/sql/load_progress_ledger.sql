WITH $staged,
$saved,
pending AS (
    SELECT
        source_key,
        request_id NOT IN (SELECT request_id FROM service_request) AS is_new,
        (dense_rank() OVER (ORDER BY source_key) - 1) // 50000 + 1 AS batch_no
    FROM parsed
    WHERE request_id IS NOT NULL AND source_key > (SELECT saved_key FROM saved)
),
batches AS (
    SELECT
        batch_no,
        min(source_key) AS first_source_key,
        max(source_key) AS last_source_key,
        count(*) AS batch_rows,
        count(DISTINCT source_key) FILTER (is_new) AS batch_new_requests
    FROM pending
    GROUP BY batch_no
)
SELECT
    *,
    ((SELECT processed FROM saved) + sum(batch_rows) OVER so_far)::BIGINT AS source_rows_processed,
    ((SELECT inserted FROM saved) + sum(batch_new_requests) OVER so_far)::BIGINT
        AS requests_inserted
FROM batches
WINDOW so_far AS (ORDER BY batch_no)
