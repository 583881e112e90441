-- uses: silent_holes, retry_schedule
WITH answers AS (
    SELECT DISTINCT hole.station_code, hole.variable, hole.start_date, datetime, value
    FROM silent_holes hole
    JOIN retry_schedule USING (station_code, variable)
    JOIN cached_readings
        ON file_path = 'observations/' || hole.variable || '/' || hole.station_code || '.parquet'
        AND datetime::DATE BETWEEN start_date AND end_date
    WHERE value IS NOT NULL AND NOT in_cooldown
)
SELECT
    station_code, variable, start_date, end_date, days,
    CASE WHEN in_cooldown THEN 'cooldown' WHEN count(value) > 0 THEN 'has_data' ELSE 'empty' END
        AS result,
    count(value) AS recovered,
    coalesce(sum(value) FILTER (isfinite(value) AND value > 0), 0) AS value_sum,
    if(result = 'empty', 0, days - count(DISTINCT datetime::DATE)) AS days_left
FROM silent_holes
JOIN retry_schedule USING (station_code, variable)
LEFT JOIN answers USING (station_code, variable, start_date)
GROUP BY station_code, variable, start_date, end_date, days, in_cooldown
