-- uses: station_state
SELECT
    station_code, variable, status,
    CASE
        WHEN known_data_end IS NULL THEN 30
        WHEN DATE '2024-02-20' - known_data_end <= 30 THEN 1
        WHEN DATE '2024-02-20' - known_data_end <= 365 THEN 3
        ELSE 7
    END AS ttl_days,
    last_checked + to_days(ttl_days) <= TIMESTAMP '2024-02-20 12:00:00' AS empties_expired,
    consecutive_errors > 0 AND last_checked > TIMESTAMP '2024-02-19 12:00:00' AS in_cooldown,
    status = 'active' AND NOT in_cooldown AND last_checked <= TIMESTAMP '2024-02-20 11:00:00'
        AS tail_due
FROM station_state
