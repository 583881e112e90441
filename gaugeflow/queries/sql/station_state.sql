WITH series AS (
    SELECT
        station_code, variable,
        string_agg(CASE result WHEN 'has_data' THEN 'd' WHEN 'empty' THEN 'e' ELSE 'x' END, ''
            ORDER BY seq) AS results,
        min(data_start) FILTER (result = 'has_data') AS known_data_start,
        max(data_end) FILTER (result = 'has_data') AS known_data_end,
        arg_max(checked_at, seq) AS last_checked
    FROM (SELECT DISTINCT * FROM fetch_log)
    GROUP BY station_code, variable
)
SELECT
    station_code, variable,
    CASE
        WHEN results LIKE '%xxx' THEN 'error'
        WHEN rtrim(results, 'x') LIKE '%d' THEN 'active'
        WHEN rtrim(results, 'x') LIKE '%e' THEN 'inactive'
        ELSE 'unknown'
    END AS status,
    length(results) - length(rtrim(results, 'x')) AS consecutive_errors,
    known_data_start, known_data_end, last_checked
FROM series
