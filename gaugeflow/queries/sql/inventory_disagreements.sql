-- uses: listed_stations
WITH latest AS (
    SELECT *
    FROM listed_stations
    SEMI JOIN (
        SELECT inventory_kind, max(fetched_at) AS fetched_at FROM station_snapshots GROUP BY ALL
    ) USING (inventory_kind, fetched_at)
)
SELECT
    station_code,
    CASE
        WHEN f.record_id IS NULL THEN 'only_active'
        WHEN a.record_id IS NULL THEN if(f.station_type = 'telemetric', 'not_active', NULL)
        WHEN f.station_type IS DISTINCT FROM 'telemetric' THEN 'type_differs'
        WHEN f.latitude <> a.latitude OR f.longitude <> a.longitude THEN 'position_differs'
    END AS problem,
    f.station_type AS full_type, f.latitude AS full_latitude, f.longitude AS full_longitude,
    a.latitude AS active_latitude, a.longitude AS active_longitude
FROM (SELECT * FROM latest WHERE inventory_kind = 'full') f
FULL JOIN (SELECT * FROM latest WHERE inventory_kind = 'active') a USING (station_code)
WHERE problem IS NOT NULL
