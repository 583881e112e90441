WITH pooled AS (
    SELECT
        seq, station_code, variable, count(*) AS row_count,
        min(datetime)::DATE AS pool_start, max(datetime)::DATE AS pool_end
    FROM (SELECT DISTINCT * FROM observation_pool)
    GROUP BY ALL
)
SELECT
    seq, station_code, variable,
    CASE
        WHEN result IS NULL THEN 'unlogged'
        WHEN result <> 'has_data' THEN if(row_count > 0, 'unexpected_rows', NULL)
        WHEN row_count IS NULL THEN 'no_rows'
        WHEN pool_start IS DISTINCT FROM data_start OR pool_end IS DISTINCT FROM data_end
            THEN 'extent_differs'
    END AS problem,
    coalesce(row_count, 0) AS pool_rows, pool_start, pool_end, result, data_start, data_end
FROM pooled FULL JOIN (SELECT DISTINCT * FROM fetch_log) USING (seq, station_code, variable)
WHERE problem IS NOT NULL
