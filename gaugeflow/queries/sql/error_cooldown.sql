-- uses: station_state
SELECT
    station_code, variable, status, consecutive_errors,
    last_checked + INTERVAL 24 HOUR AS cooling_until
FROM station_state
WHERE consecutive_errors > 0 AND cooling_until > TIMESTAMP '2024-02-20 12:00:00'
