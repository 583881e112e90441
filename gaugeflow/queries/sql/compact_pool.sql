-- uses: current_readings
SELECT *, row_number() OVER (PARTITION BY station_code, variable ORDER BY datetime) AS reading_no
FROM current_readings
JOIN (
    SELECT station_code, variable, datetime, count(DISTINCT seq) AS versions
    FROM observation_pool
    WHERE value IS NOT NULL
    GROUP BY ALL
) USING (station_code, variable, datetime)
