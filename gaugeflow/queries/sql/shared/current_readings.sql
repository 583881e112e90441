SELECT station_code, variable, datetime, value, seq, fetched_at
FROM observation_pool
WHERE datetime IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_code, variable, datetime ORDER BY seq DESC) = 1
