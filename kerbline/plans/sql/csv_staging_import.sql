WITH $imported
SELECT * EXCLUDE (file_name), trim(unique_key, ' ') AS request_id_check FROM imported
