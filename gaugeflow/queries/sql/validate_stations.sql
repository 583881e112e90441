SELECT
    *,
    CASE
        WHEN coalesce(station_code, '') = '' THEN 'blank_code'
        WHEN (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE THEN 'bad_coordinates'
    END AS reject_reason
FROM (SELECT * REPLACE (trim(station_code, E' \t\r\n') AS station_code) FROM station_snapshots)
