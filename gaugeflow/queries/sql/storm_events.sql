-- uses: telemetric_rain
WITH wet AS (
    SELECT
        *,
        datetime > lag(datetime) OVER (PARTITION BY station_code ORDER BY datetime)
            + INTERVAL 6 HOUR AS after_break
    FROM telemetric_rain
    WHERE value > 0
)
SELECT
    station_code, min(datetime) AS started_at, max(datetime) AS ended_at, count(*) AS wet_readings,
    sum(value) AS rain_mm, max(value) AS peak_mm,
    first(datetime ORDER BY value DESC, datetime) AS peak_at
FROM (
    SELECT *, count(*) FILTER (after_break) OVER (
        PARTITION BY station_code ORDER BY datetime
    ) AS storm
    FROM wet
)
GROUP BY station_code, storm
