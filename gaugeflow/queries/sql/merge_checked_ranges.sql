-- uses: checked_days
WITH days AS (
    SELECT DISTINCT station_code, variable, day, unnest([result, 'any']) AS kind FROM checked_days
), runs AS (
    SELECT station_code, variable, kind, min(day) AS start_date, max(day) AS end_date
    FROM (
        SELECT *, day - row_number() OVER (
            PARTITION BY station_code, variable, kind ORDER BY day
        )::INTEGER AS run
        FROM days
    )
    GROUP BY station_code, variable, kind, run
)
SELECT station_code, variable, kind, runs.start_date, runs.end_date, count(DISTINCT seq) AS fetches
FROM runs JOIN fetch_log USING (station_code, variable)
WHERE result <> 'error'
    AND kind IN (result, 'any')
    AND fetch_log.start_date BETWEEN runs.start_date AND runs.end_date
GROUP BY ALL
