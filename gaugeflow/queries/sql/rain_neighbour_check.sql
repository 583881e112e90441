-- uses: daily_rain
WITH totals AS (
    SELECT station_code, reading_date, round(rain_mm, 3)::DECIMAL(30, 3) AS total FROM daily_rain
), gauges AS (
    SELECT * FROM stations SEMI JOIN totals USING (station_code)
    WHERE latitude <> 0 OR longitude <> 0
), pairs AS MATERIALIZED (
    SELECT
        own.station_code, other.station_code AS other_code,
        round(2 * 6371000 * asin(sqrt(least(1,
            sin(radians(other.latitude - own.latitude) / 2) ** 2
            + cos(radians(own.latitude)) * cos(radians(other.latitude))
                * sin(radians(other.longitude - own.longitude) / 2) ** 2
        )))) AS distance_m
    FROM gauges own JOIN gauges other ON own.station_code <> other.station_code
    WHERE distance_m <= 100000
), nearest AS (
    SELECT own.station_code, own.reading_date, other.total
    FROM totals own
    JOIN pairs USING (station_code)
    JOIN totals other ON other.station_code = other_code AND other.reading_date = own.reading_date
    QUALIFY row_number() OVER (
        PARTITION BY own.station_code, own.reading_date ORDER BY distance_m, other_code
    ) <= 5
), medians AS (
    SELECT station_code, reading_date, count(*) AS found, median(total::DECIMAL(31, 4)) AS middle
    FROM nearest
    GROUP BY ALL
)
SELECT
    station_code, reading_date, total::DOUBLE AS rain_mm,
    coalesce(found, 0) AS neighbours, middle::DOUBLE AS median_mm,
    CASE
        WHEN neighbours < 2 THEN 'unchecked'
        WHEN total > 5 + 2 * middle THEN 'too_wet'
        WHEN middle > 5 + 2 * total THEN 'too_dry'
        ELSE 'consistent'
    END AS verdict
FROM totals LEFT JOIN medians USING (station_code, reading_date)
