-- uses: station_state
SELECT * REPLACE (
    coalesce(status, 'unknown') AS status, coalesce(consecutive_errors, 0) AS consecutive_errors
)
FROM (SELECT station_code, unnest(['chuva', 'nivel', 'vazao', 'cota']) AS variable FROM stations)
LEFT JOIN station_state USING (station_code, variable)
