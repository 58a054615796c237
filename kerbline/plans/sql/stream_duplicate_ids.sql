SELECT
    trim(unique_key, ' ') AS request_id_check,
    count(*) AS occurrences,
    min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at
FROM request_feed
WHERE request_id_check <> ''
GROUP BY ALL
HAVING occurrences > 1
