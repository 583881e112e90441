-- uses: plausible_readings
SELECT station_code, reading_date, sum(value) AS rain_mm
FROM plausible_readings
WHERE variable = 'chuva'
GROUP BY ALL
