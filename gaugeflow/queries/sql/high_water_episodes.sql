-- uses: plausible_readings
WITH thresholds AS (
    SELECT
        station_code, variable, list(value ORDER BY value)[(95 * count(*) + 99) // 100] AS threshold
    FROM plausible_readings
    WHERE variable <> 'chuva'
    GROUP BY station_code, variable
    HAVING count(*) >= 100
), marked AS (
    SELECT
        *,
        (lag(value) OVER in_time > threshold
            AND datetime <= lag(datetime) OVER in_time + INTERVAL 24 HOUR) IS NOT TRUE AS opens
    FROM plausible_readings JOIN thresholds USING (station_code, variable)
    WINDOW in_time AS (PARTITION BY station_code, variable ORDER BY datetime)
)
SELECT
    station_code, variable, min(datetime) AS started_at, max(datetime) AS ended_at,
    count(*) AS readings, max(value) AS peak_value,
    first(datetime ORDER BY value DESC, datetime) AS peak_at, threshold
FROM (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY station_code, variable ORDER BY datetime
    ) AS episode
    FROM marked
    WHERE value > threshold
)
GROUP BY station_code, variable, episode, threshold
