WITH $records,
expected AS (SELECT list(column_name) AS names FROM (DESCRIBE staging_request))
SELECT
    file_name,
    bool_or(record_no = 0 AND fields = (SELECT names FROM expected)) AS header_ok,
    count(*) FILTER (record_no <> 0) AS source_rows,
    count(*) FILTER (record_no <> 0 AND len(fields) = 44) AS staging_rows,
    source_rows - staging_rows AS difference
FROM records
GROUP BY file_name
