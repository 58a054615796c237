$records,
imported AS (
    SELECT
        file_name,
        fields[1] AS unique_key, fields[2] AS created_date, fields[3] AS closed_date,
        fields[4] AS agency, fields[5] AS agency_name, fields[6] AS problem,
        fields[7] AS problem_detail, fields[8] AS extra_note, fields[9] AS location_type,
        fields[10] AS incident_zip, fields[11] AS incident_address, fields[12] AS street_name,
        fields[13] AS side_street_1, fields[14] AS side_street_2, fields[15] AS corner_street_1,
        fields[16] AS corner_street_2, fields[17] AS address_kind, fields[18] AS city,
        fields[19] AS nearby_sight, fields[20] AS facility_kind, fields[21] AS status,
        fields[22] AS target_date, fields[23] AS resolution_description,
        fields[24] AS last_action_date, fields[25] AS ward, fields[26] AS council_seat,
        fields[27] AS patrol_sector, fields[28] AS parcel_number, fields[29] AS borough,
        fields[30] AS grid_x, fields[31] AS grid_y, fields[32] AS channel_type,
        fields[33] AS green_name, fields[34] AS green_borough, fields[35] AS vehicle_kind,
        fields[36] AS fleet_base, fields[37] AS pickup_point, fields[38] AS bridge_name,
        fields[39] AS bridge_heading, fields[40] AS ramp_name, fields[41] AS road_stretch,
        fields[42] AS latitude, fields[43] AS longitude, fields[44] AS map_tile
    FROM records
    WHERE record_no <> 0 AND len(fields) = 44
)
