-- uses: current_readings
SELECT
    station_code, variable, datetime AS latest_at, value AS latest_value,
    lag(datetime) OVER in_time AS previous_at, lag(value) OVER in_time AS previous_value,
    datetime < TIMESTAMP '2024-02-18 12:00:00' AS silent
FROM current_readings
WINDOW in_time AS (PARTITION BY station_code, variable ORDER BY datetime)
QUALIFY lead(datetime) OVER in_time IS NULL
