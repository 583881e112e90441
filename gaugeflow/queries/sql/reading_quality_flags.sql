-- uses: plausible_readings
WITH rivers AS (
    SELECT
        *,
        lag(value) OVER in_time AS earlier,
        lead(value) OVER in_time AS later,
        row_number() OVER in_time
            - row_number() OVER (PARTITION BY station_code, variable, value ORDER BY datetime)
            AS run
    FROM plausible_readings
    WHERE variable <> 'chuva'
    WINDOW in_time AS (PARTITION BY station_code, variable ORDER BY datetime)
)
SELECT
    station_code, variable, datetime, value,
    CASE
        WHEN earlier > 0 AND later > 0 AND value > 2 * earlier AND value > 2 * later THEN 'spike'
        WHEN count(*) OVER (PARTITION BY station_code, variable, value, run) >= 20 THEN 'stuck'
    END AS flag
FROM rivers
QUALIFY flag IS NOT NULL
UNION ALL
SELECT station_code, variable, datetime, value, if(isfinite(value), 'negative', 'not_finite')
FROM current_readings
WHERE NOT isfinite(value) OR value < 0
