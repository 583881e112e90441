-- uses: daily_rain
WITH spells AS (
    SELECT
        station_code, min(reading_date) AS start_date, max(reading_date) AS end_date,
        count(*) AS days
    FROM (
        SELECT *, reading_date - row_number() OVER (
            PARTITION BY station_code ORDER BY reading_date
        )::INTEGER AS run
        FROM daily_rain
        WHERE round(rain_mm, 3) < 1
    )
    GROUP BY station_code, run
)
SELECT spells.*, if(next_day.rain_mm IS NULL, 'no_data', 'rain') AS ended_by
FROM spells
LEFT JOIN daily_rain next_day
    ON next_day.station_code = spells.station_code AND next_day.reading_date = end_date + 1
WHERE days >= 10
