-- uses: telemetric_rain
WITH totals AS (
    SELECT *, round(sum(value) OVER (
        PARTITION BY station_code, duration_hours ORDER BY epoch_us(datetime)
        RANGE BETWEEN duration_hours * 3600000000 - 1 PRECEDING AND CURRENT ROW
    ), 3) AS total
    FROM (SELECT *, unnest([1, 6, 24, 72]) AS duration_hours FROM telemetric_rain)
)
SELECT
    station_code, year(datetime)::INTEGER AS calendar_year, duration_hours,
    max(total) AS peak_mm, first(datetime ORDER BY total DESC, datetime) AS ended_at
FROM totals
GROUP BY ALL
