-- uses: plausible_readings
SELECT station_code, datetime, value
FROM plausible_readings JOIN stations USING (station_code)
WHERE variable = 'chuva' AND station_type = 'telemetric'
