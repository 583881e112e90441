-- uses: daily_flow
SELECT
    station_code, unnest([5, 10, 25, 50, 75, 90, 95]) AS exceedance_pct, days, unnest(flows) AS flow
FROM (
    SELECT
        station_code, count(*) AS days,
        quantile_cont(flow, [0.95, 0.9, 0.75, 0.5, 0.25, 0.1, 0.05]) AS flows
    FROM daily_flow
    GROUP BY station_code
)
WHERE days >= 30
