WITH $matched,
$named,
$saved,
pending AS (
    SELECT *, (dense_rank() OVER (ORDER BY source_key) - 1) // 50000 + 1 AS batch_no
    FROM named
    WHERE source_key > (SELECT saved_key FROM saved)
),
names AS (
    SELECT code_key, name_key, batch_no FROM pending
    UNION
    SELECT code_key, name_key, 0 FROM stored_names
),
failures AS (
    SELECT batch_no FROM pending WHERE reasons <> ''
    UNION
    SELECT later.batch_no
    FROM names AS later JOIN names AS earlier USING (code_key)
    WHERE later.name_key <> earlier.name_key AND earlier.batch_no <= later.batch_no
    UNION
    SELECT batch_no
    FROM pending JOIN matched USING (request_id)
    WHERE reasons = '' AND (len(category_ids) > 1 OR len(location_ids) > 1)
),
outcomes AS (
    SELECT
        *,
        batch_no = (SELECT min(batch_no) FROM failures) AS has_failed,
        coalesce(batch_no < (SELECT min(batch_no) FROM failures), true) AS is_committed,
        request_id NOT IN (SELECT request_id FROM service_request) AS is_new
    FROM pending
)
SELECT
    1::BIGINT AS load_id,
    coalesce(max(source_key) FILTER (is_committed), (SELECT saved_key FROM saved))
        AS last_source_key,
    (SELECT processed FROM saved) + count(*) FILTER (is_committed) AS source_rows_processed,
    (SELECT inserted FROM saved) + count(*) FILTER (is_committed AND is_new) AS requests_inserted,
    count(DISTINCT batch_no) FILTER (is_committed) AS batches_committed,
    count(*) FILTER (has_failed) AS failed_batch_rows
FROM outcomes
