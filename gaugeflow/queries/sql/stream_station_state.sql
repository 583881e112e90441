-- uses: station_state, merge_checked_ranges
SELECT
    station_state.*,
    count(*) FILTER (kind <> 'any') AS range_count,
    coalesce(sum(end_date - start_date + 1) FILTER (kind = 'any'), 0)::BIGINT AS checked_days
FROM station_state LEFT JOIN merge_checked_ranges USING (station_code, variable)
GROUP BY ALL
