SELECT DISTINCT
    station_code, variable, result,
    start_date + unnest(range(end_date - start_date + 1))::INTEGER AS day
FROM fetch_log
WHERE result <> 'error'
