-- uses: operational_day_rain
SELECT
    station_code, operational_day, readings,
    round(days.rain_mm, 3) AS rain_mm, round(days.rain_mm, 3) >= 50 AS heavy
FROM operational_day_rain days
