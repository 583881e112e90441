WITH steps AS (
    SELECT
        station_code, variable, datetime, seq, fetched_at,
        lag(value) OVER (PARTITION BY station_code, variable, datetime ORDER BY seq) AS old_value,
        value AS new_value
    FROM (SELECT DISTINCT * FROM observation_pool WHERE datetime IS NOT NULL AND value IS NOT NULL)
)
SELECT *, row_number() OVER reading AS revision_no, lead(seq) OVER reading IS NULL AS is_latest
FROM steps
WHERE old_value <> new_value
WINDOW reading AS (PARTITION BY station_code, variable, datetime ORDER BY seq)
