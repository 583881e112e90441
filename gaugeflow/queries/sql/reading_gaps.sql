-- uses: current_readings
WITH intervals AS (
    SELECT
        station_code, variable,
        lag(datetime) OVER (PARTITION BY station_code, variable ORDER BY datetime) AS last_before,
        datetime AS first_after,
        date_sub('second', last_before, first_after) AS gap_seconds
    FROM current_readings
), steps AS (
    SELECT station_code, variable, gap_seconds AS step_seconds
    FROM intervals
    WHERE gap_seconds IS NOT NULL
    GROUP BY station_code, variable, gap_seconds
    QUALIFY row_number() OVER (
        PARTITION BY station_code, variable ORDER BY count(*) DESC, gap_seconds
    ) = 1
)
SELECT * FROM intervals JOIN steps USING (station_code, variable) WHERE gap_seconds > step_seconds
