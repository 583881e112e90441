-- uses: current_readings
WITH months AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', data_start), date_trunc('month', data_end), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM (
        SELECT
            station_code, variable,
            min(datetime)::DATE AS data_start, max(datetime)::DATE AS data_end
        FROM current_readings
        GROUP BY ALL
    )
)
SELECT
    station_code, variable, month_start,
    count(datetime) AS readings,
    count(DISTINCT datetime::DATE) AS days_with_data,
    days_with_data / day(last_day(month_start)) AS completeness,
    data_start, data_end
FROM months
LEFT JOIN (SELECT *, date_trunc('month', datetime)::DATE AS month_start FROM current_readings)
    USING (station_code, variable, month_start)
GROUP BY station_code, variable, month_start, data_start, data_end
