-- uses: daily_rain
WITH months AS (
    SELECT
        station_code, latitude, longitude, date_trunc('month', reading_date)::DATE AS month_start,
        sum(rain_mm) AS rain_mm
    FROM daily_rain JOIN stations USING (station_code)
    WHERE station_type = 'pluviometrica' AND (latitude != 0 OR longitude != 0)
    GROUP BY ALL HAVING count(*) = day(last_day(min(reading_date)))
), compared AS (
    SELECT
        a.station_code, a.month_start, a.rain_mm, count(*) AS neighbours, avg(b.rain_mm) AS regional_mm
    FROM months a JOIN months b ON a.month_start = b.month_start AND a.station_code != b.station_code
    WHERE 2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) <= 100
    GROUP BY ALL
)
SELECT
    *,
    sum(rain_mm) OVER so_far AS cumulative_mm,
    sum(regional_mm) OVER so_far AS cumulative_regional_mm,
    cumulative_mm / nullif(cumulative_regional_mm, 0) AS ratio_so_far,
    sum(rain_mm) OVER later / nullif(sum(regional_mm) OVER later, 0) AS ratio_after
FROM compared
WINDOW
    so_far AS (PARTITION BY station_code ORDER BY month_start),
    later AS (
        PARTITION BY station_code ORDER BY month_start ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
