SELECT trim(unique_key, ' ') AS request_id_check, count(*) AS occurrences
FROM staging_request
GROUP BY 1
HAVING occurrences > 1
