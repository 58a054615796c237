WITH $staged,
$named,
$saved,
pending AS (
    FROM named WHERE request_id IS NOT NULL AND source_key > (SELECT saved_key FROM saved)
),
sound AS (FROM pending WHERE reasons = ''),
accepted_names AS (
    FROM stored_names
    UNION ALL
    SELECT code_key, min(name_key)
    FROM sound ANTI JOIN stored_names USING (code_key)
    GROUP BY code_key
    HAVING count(DISTINCT name_key) = 1
),
added AS (
    SELECT request_id
    FROM sound
    SEMI JOIN accepted_names USING (code_key, name_key)
    ANTI JOIN service_request USING (request_id)
),
requests AS (SELECT request_id FROM service_request UNION ALL FROM added)
SELECT
    1::BIGINT AS load_id,
    coalesce((SELECT max(source_key) FROM pending), saved_key) AS last_source_key,
    processed + (SELECT count(*) FROM pending) AS source_rows_processed,
    inserted + (SELECT count(*) FROM added) AS requests_inserted,
    (SELECT count(*) FROM requests) AS request_rows,
    (SELECT count(DISTINCT request_id) FROM requests) AS distinct_request_ids
FROM saved
