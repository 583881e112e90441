-- uses: current_readings
SELECT station_code, variable, datetime, datetime::DATE AS reading_date, value
FROM current_readings
WHERE isfinite(value) AND value >= 0
