-- uses: nearest_rain_gauges, daily_flow, daily_rain
SELECT
    river.station_code, (river.reading_date - rain.reading_date)::INTEGER AS lag_days, gauge_code,
    count(*) AS pairs,
    if(count(DISTINCT flow) > 1 AND count(DISTINCT rain_mm) > 1, corr(flow, rain_mm), NULL)
        AS correlation
FROM daily_flow river
JOIN nearest_rain_gauges USING (station_code)
JOIN daily_rain rain ON rain.station_code = gauge_code
WHERE gauge_rank = 1 AND river.reading_date - rain.reading_date BETWEEN 0 AND 7
GROUP BY river.station_code, lag_days, gauge_code
HAVING count(*) >= 30
