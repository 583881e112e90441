-- uses: listed_stations
WITH snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY inventory_kind ORDER BY fetched_at) AS number
    FROM (SELECT DISTINCT inventory_kind, fetched_at FROM station_snapshots)
), sightings AS (
    SELECT
        inventory_kind, station_code, fetched_at, number,
        struct_pack(
            name, latitude, longitude, station_type, state,
            municipality, basin, subbasin, river, responsible
        ) AS attributes
    FROM listed_stations JOIN snapshots USING (inventory_kind, fetched_at)
), versions AS (
    SELECT
        inventory_kind, station_code, attributes,
        min(fetched_at) AS valid_from, max(number) + 1 AS number
    FROM (
        SELECT *, number - row_number() OVER (
            PARTITION BY inventory_kind, station_code, attributes ORDER BY number
        ) AS run
        FROM sightings
    )
    GROUP BY inventory_kind, station_code, attributes, run
)
SELECT
    inventory_kind, station_code, valid_from, snapshots.fetched_at AS valid_to,
    CASE
        WHEN sightings.fetched_at IS NOT NULL THEN 'changed'
        WHEN snapshots.fetched_at IS NOT NULL THEN 'removed'
    END AS ended_by,
    unnest(versions.attributes)
FROM versions
LEFT JOIN snapshots USING (inventory_kind, number)
LEFT JOIN sightings USING (inventory_kind, station_code, number)
