WITH fetches AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        count(*) OVER (PARTITION BY station_code, variable) AS total,
        CASE
            WHEN result = 'has_data' THEN 'active'
            WHEN result = 'empty' THEN 'inactive'
            WHEN lag(result) OVER in_order = 'error' AND lag(result, 2) OVER in_order = 'error'
                THEN 'error'
        END AS to_status
    FROM (SELECT DISTINCT * FROM fetch_log)
    WINDOW in_order AS (PARTITION BY station_code, variable ORDER BY seq)
), settings AS (
    SELECT
        *,
        lag(to_status, 1, 'unknown') OVER (PARTITION BY station_code, variable ORDER BY seq)
            AS from_status
    FROM fetches
    WHERE to_status IS NOT NULL
)
SELECT
    seq, station_code, variable, checked_at, from_status, to_status,
    coalesce(lead(place) OVER changes, total + 1) - place AS fetches,
    lead(seq) OVER changes AS next_seq
FROM settings
WHERE from_status <> to_status
WINDOW changes AS (PARTITION BY station_code, variable ORDER BY seq)
