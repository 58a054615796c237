WITH $records
SELECT
    trim(fields[1], ' ') AS source_key,
    count(*) AS source_records,
    min(record_id) AS first_record_id
FROM records ANTI JOIN staging_request ON trim(unique_key, ' ') = trim(fields[1], ' ')
WHERE record_no <> 0 AND len(fields) = 44 AND source_key <> ''
GROUP BY 1
