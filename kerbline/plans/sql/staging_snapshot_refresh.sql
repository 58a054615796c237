WITH
$imported,
exported AS (SELECT DISTINCT trim(COLUMNS(* EXCLUDE (file_name)), ' ') FROM imported),
staged AS (SELECT DISTINCT trim(coalesce(COLUMNS(*), ''), ' ') FROM staging_request),
layout AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE staging_request)),
differing AS (
    SELECT DISTINCT unique_key, column_name
    FROM (UNPIVOT exported ON * EXCLUDE (unique_key) INTO NAME column_name VALUE newer)
    JOIN (UNPIVOT staged ON * EXCLUDE (unique_key) INTO NAME column_name VALUE older)
        USING (unique_key, column_name)
    WHERE newer <> older
),
differences AS (
    SELECT unique_key, string_agg(column_name, ',' ORDER BY place) AS column_names
    FROM differing JOIN layout USING (column_name)
    GROUP BY unique_key
)
SELECT
    unique_key AS source_key,
    CASE
        WHEN newer > 1 THEN 'conflict'
        WHEN older IS NULL THEN 'new'
        WHEN column_names IS NULL THEN 'unchanged'
        ELSE 'changed'
    END AS outcome,
    newer AS exported_versions,
    coalesce(older, 0) AS staged_versions,
    CASE WHEN outcome = 'changed' THEN column_names END AS changed_columns
FROM (SELECT unique_key, count(*) AS newer FROM exported GROUP BY unique_key)
LEFT JOIN (SELECT unique_key, count(*) AS older FROM staged GROUP BY unique_key) USING (unique_key)
LEFT JOIN differences USING (unique_key)
WHERE unique_key <> ''
