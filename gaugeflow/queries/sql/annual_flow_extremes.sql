-- uses: daily_flow
WITH weeks AS (
    SELECT
        station_code, year(last_day.reading_date)::INTEGER AS calendar_year, last_day.flow,
        if(count(*) = 7, avg(earlier.flow), NULL) AS week_flow
    FROM daily_flow last_day JOIN daily_flow earlier USING (station_code)
    WHERE last_day.reading_date - earlier.reading_date BETWEEN 0 AND 6
    GROUP BY station_code, last_day.reading_date, last_day.flow
), peaks AS (
    SELECT
        station_code, year(datetime)::INTEGER AS calendar_year, max(value) AS peak_flow,
        first(datetime ORDER BY value DESC, datetime) AS peak_at
    FROM plausible_readings
    WHERE variable = 'vazao'
    GROUP BY ALL
)
SELECT
    station_code, calendar_year, count(*) AS days, avg(flow) AS mean_flow, peak_flow, peak_at,
    min(week_flow) AS low_7day
FROM weeks JOIN peaks USING (station_code, calendar_year)
GROUP BY ALL
