-- uses: requested_days
SELECT station_code, variable, min(day) AS start_date, max(day) AS end_date, count(*) AS days
FROM (
    SELECT *, day - row_number() OVER (
        PARTITION BY station_code, variable ORDER BY day
    )::INTEGER AS run
    FROM requested_days
    WHERE NOT is_checked
)
GROUP BY station_code, variable, run
