-- uses: requested_days, retry_schedule
SELECT
    station_code, variable, min(day) AS start_date, max(day) AS end_date,
    count(*) FILTER (NOT is_checked) AS unchecked_days,
    count(*) FILTER (is_checked) AS retry_days
FROM (
    SELECT *, day - row_number() OVER (
        PARTITION BY station_code, variable ORDER BY day
    )::INTEGER AS run
    FROM requested_days LEFT JOIN retry_schedule USING (station_code, variable)
    WHERE NOT is_checked OR (is_empty AND empties_expired)
)
GROUP BY station_code, variable, run
