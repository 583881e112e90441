-- uses: operational_day_rain
WITH links AS (
    SELECT
        station_code, y / 2 AS node_latitude, x / 2 AS node_longitude,
        2 * 6371 * asin(sqrt(
            sin(radians(node_latitude - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(node_latitude))
                * sin(radians(node_longitude - longitude) / 2) ** 2
        )) AS km
    FROM stations
    JOIN range(-68, 13) parallels(y) ON y BETWEEN 2 * latitude - 4 AND 2 * latitude + 4
    JOIN range(-148, -69) meridians(x) ON x BETWEEN 2 * longitude - 4 AND 2 * longitude + 4
)
SELECT
    operational_day, node_latitude AS latitude, node_longitude AS longitude, count(*) AS stations,
    sum(rain_mm / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS rain_mm
FROM operational_day_rain JOIN links USING (station_code)
WHERE km <= 100
GROUP BY operational_day, node_latitude, node_longitude
