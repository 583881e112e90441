-- uses: current_readings
SELECT station_code, datetime, value, name, station_type
FROM current_readings JOIN stations USING (station_code)
WHERE variable = 'chuva'
    AND latitude BETWEEN -26 AND -18
    AND longitude BETWEEN -52 AND -42
    AND datetime::DATE BETWEEN DATE '2023-12-01' AND DATE '2024-02-19'
