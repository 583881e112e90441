-- uses: validate_stations
SELECT * EXCLUDE (reject_reason)
FROM validate_stations
WHERE reject_reason IS NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY inventory_kind, fetched_at, station_code)
