-- uses: retry_schedule
SELECT station_code, variable, DATE '2024-02-19' AS start_date, DATE '2024-02-20' AS end_date
FROM retry_schedule JOIN stations USING (station_code)
WHERE tail_due
