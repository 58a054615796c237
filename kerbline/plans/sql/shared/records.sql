-- Each export record with the list of its unquoted fields.
records AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM export_record
)
