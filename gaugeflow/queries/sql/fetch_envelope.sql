-- uses: fetch_targets
SELECT *, end_date - start_date + 1 - wanted_days AS refetched_days
FROM (
    SELECT
        station_code, variable, min(start_date) AS start_date, max(end_date) AS end_date,
        count(*) AS targets, sum(unchecked_days + retry_days)::BIGINT AS wanted_days
    FROM fetch_targets
    GROUP BY station_code, variable
)
