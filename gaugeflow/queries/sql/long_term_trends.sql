-- uses: daily_rain, daily_flow
WITH days AS (
    SELECT station_code, 'chuva' AS variable, reading_date, rain_mm AS value FROM daily_rain
    UNION ALL
    SELECT station_code, 'vazao', reading_date, flow FROM daily_flow
), means AS (
    SELECT
        station_code, variable, year(reading_date) AS y, month(reading_date) AS season,
        round(avg(value), 6) AS mean
    FROM days GROUP BY ALL HAVING count(*) >= 25
), pairs AS (
    SELECT
        station_code, variable, sum(sign(b.mean - a.mean))::BIGINT AS score,
        median((b.mean - a.mean) / (b.y - a.y)) AS slope_per_year
    FROM means a JOIN means b USING (station_code, variable, season)
    WHERE a.y < b.y GROUP BY ALL
), sizes AS (
    SELECT station_code, variable, count(*) AS k, if(grouping(mean) = 1, 1, -1) AS direction
    FROM means
    GROUP BY GROUPING SETS ((station_code, variable, season), (station_code, variable, season, mean))
), spreads AS (
    SELECT
        station_code, variable, sum(k) FILTER (direction = 1)::BIGINT AS months,
        sum(direction * k * (k - 1) * (2 * k + 5)) / 18 AS variance
    FROM sizes GROUP BY ALL
)
SELECT
    station_code, variable, months, score, slope_per_year,
    if(variance = 0, 0, (score - sign(score)) / sqrt(variance)) AS z,
    CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend
FROM pairs JOIN spreads USING (station_code, variable)
WHERE months >= 60
