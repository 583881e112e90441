-- uses: current_readings
WITH pairs AS (
    SELECT
        river.station_code, gauge.station_code AS gauge_code,
        round(2 * 6371000 * asin(sqrt(least(1,
            sin(radians(gauge.latitude - river.latitude) / 2) ** 2
            + cos(radians(river.latitude)) * cos(radians(gauge.latitude))
                * sin(radians(gauge.longitude - river.longitude) / 2) ** 2
        ))))::BIGINT AS distance_m
    FROM stations river
    JOIN stations gauge
        ON river.station_type = 'fluviometrica' AND gauge.station_type = 'pluviometrica'
    WHERE gauge.station_code IN (SELECT station_code FROM current_readings WHERE variable = 'chuva')
)
SELECT
    station_code,
    row_number() OVER (PARTITION BY station_code ORDER BY distance_m, gauge_code)::INTEGER
        AS gauge_rank,
    gauge_code, distance_m
FROM pairs
QUALIFY gauge_rank <= 3
