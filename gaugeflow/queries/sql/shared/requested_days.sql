-- uses: checked_days
SELECT
    station_code, variable, day,
    count(result) > 0 AS is_checked,
    count(*) FILTER (result = 'empty') > 0 AS is_empty
FROM (
    SELECT *, unnest(range(DATE '2020-01-01', DATE '2024-02-21', INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT station_code, unnest(['chuva', 'nivel', 'vazao', 'cota']) AS variable FROM stations
    )
)
LEFT JOIN checked_days USING (station_code, variable, day)
GROUP BY station_code, variable, day
