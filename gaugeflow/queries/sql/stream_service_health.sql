SELECT
    time_bucket(INTERVAL 6 HOUR, checked_at) AS window_start,
    count(*) AS fetches,
    count(*) FILTER (result = 'has_data') AS with_data,
    count(*) FILTER (result = 'empty') AS without_data,
    count(*) FILTER (result = 'error') AS failed,
    failed / fetches AS error_rate,
    failed >= 3 AND error_rate > 0.5 AS outage
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY window_start
