-- uses: telemetric_rain
SELECT
    station_code,
    (datetime + INTERVAL 12 HOUR)::DATE AS operational_day,
    sum(value) AS rain_mm,
    count(*) AS readings,
    count(DISTINCT hour(datetime)) AS hours_reported
FROM telemetric_rain
WHERE datetime::TIME <= TIME '11:00:00' OR hour(datetime) >= 12
GROUP BY ALL
