-- uses: current_readings
SELECT station_code, variable, datetime, value FROM current_readings
