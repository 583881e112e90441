-- uses: plausible_readings
SELECT
    station_code, reading_date, station_type, basin,
    sum(value) FILTER (variable = 'chuva') AS rain_mm,
    avg(value) FILTER (variable = 'nivel') AS level_mean,
    avg(value) FILTER (variable = 'vazao') AS flow_mean,
    avg(value) FILTER (variable = 'cota') AS stage_mean,
    count(*) AS readings
FROM plausible_readings LEFT JOIN stations USING (station_code)
GROUP BY ALL
