-- uses: current_readings
SELECT
    station_code, variable, datetime, known.value, known.seq,
    newest.value AS current_value, known.value <> newest.value AS revised_since
FROM observation_pool known JOIN current_readings newest USING (station_code, variable, datetime)
WHERE known.value IS NOT NULL AND known.fetched_at <= TIMESTAMP '2024-02-19 12:00:00'
QUALIFY row_number() OVER (
    PARTITION BY station_code, variable, datetime ORDER BY known.seq DESC
) = 1
