WITH $records
SELECT
    record_id,
    file_name,
    record_no,
    len(fields)::INT AS field_count,
    if(field_count < 44, 'too_few_fields', 'too_many_fields') AS reason,
    record_text AS raw_record
FROM records
WHERE record_no <> 0 AND len(fields) <> 44
