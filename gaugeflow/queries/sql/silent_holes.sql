-- uses: checked_days, current_readings
WITH holes AS (
    SELECT station_code, variable, day FROM checked_days WHERE result = 'has_data'
    EXCEPT SELECT station_code, variable, day FROM checked_days WHERE result = 'empty'
    EXCEPT SELECT station_code, variable, datetime::DATE FROM current_readings
)
SELECT station_code, variable, min(day) AS start_date, max(day) AS end_date, count(*) AS days
FROM (
    SELECT *, day - row_number() OVER (
        PARTITION BY station_code, variable ORDER BY day
    )::INTEGER AS run
    FROM holes
)
GROUP BY station_code, variable, run
