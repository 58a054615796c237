-- One row per staged value, and the limits of the columns that have one.
cells AS (
    FROM staging_request UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
limits (column_name, length_limit) AS (
    VALUES
        ('agency', 20), ('agency_name', 255), ('problem', 255), ('problem_detail', 255),
        ('incident_address', 255), ('city', 100), ('borough', 100), ('incident_zip', 20),
        ('status', 100), ('channel_type', 100), ('location_type', 255),
        ('resolution_description', 65535)
)
