-- uses: daily_rain
WITH months AS (
    SELECT
        station_code, date_trunc('month', reading_date)::DATE AS month_start,
        round(sum(rain_mm), 3) AS rain_mm
    FROM daily_rain
    GROUP BY station_code, month_start
    HAVING count(*) = day(last_day(month_start))
)
SELECT
    station_code, own.month_start, own.rain_mm, count(*) AS years, avg(peer.rain_mm) AS normal_mm,
    own.rain_mm / nullif(normal_mm, 0) AS ratio,
    1 + count(*) FILTER (peer.rain_mm < own.rain_mm) AS dry_rank
FROM months own JOIN months peer USING (station_code)
WHERE month(own.month_start) = month(peer.month_start)
GROUP BY station_code, own.month_start, own.rain_mm
HAVING count(*) >= 3
