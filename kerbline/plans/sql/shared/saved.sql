saved AS (
    SELECT
        coalesce(max(last_source_key), '') AS saved_key,
        coalesce(max(source_rows_processed), 0) AS processed,
        coalesce(max(requests_inserted), 0) AS inserted
    FROM load_progress
    WHERE load_id = 1
)
