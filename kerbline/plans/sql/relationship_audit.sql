WITH
$links
SELECT
    count(*) FILTER (column_name = 'agency_code') AS missing_agency,
    count(*) FILTER (column_name = 'category_id') AS missing_category,
    count(*) FILTER (column_name = 'location_id') AS missing_location
FROM links
WHERE is_orphan
