SELECT
    request_id, experiment, request_name, variable, start_date, resolved_end,
    CASE
        WHEN NOT regexp_full_match(experiment, '[A-Za-z0-9][A-Za-z0-9._-]*') THEN 'bad_experiment'
        WHEN variable NOT IN ('chuva', 'nivel', 'vazao', 'cota') THEN 'bad_variable'
        WHEN station_type NOT IN ('fluviometrica', 'pluviometrica', 'telemetric') THEN 'bad_type'
        WHEN (resolved_end BETWEEN start_date AND DATE '2024-02-20') IS NOT TRUE THEN 'bad_dates'
        WHEN selection IS NULL THEN NULL
        WHEN selection.kind = 'codes' THEN if(
            len(codes) > 0 AND list_unique(list_append(codes, '')) = len(codes) + 1,
            NULL, 'bad_codes'
        )
        WHEN selection.kind = 'area' THEN if(
            -90 <= selection.south AND selection.south < selection.north AND selection.north <= 90
            AND -180 <= selection.west AND selection.west < selection.east
            AND selection.east <= 180,
            NULL, 'bad_area'
        )
        WHEN selection.kind = 'region' THEN if(
            selection.region IN (SELECT acronym FROM region_outlines UNION SELECT 'BR'),
            NULL, 'bad_region'
        )
        WHEN selection.kind = 'geometry' THEN if(
            selection.layer IN (SELECT layer FROM layer_files), NULL, 'bad_layer'
        )
        ELSE 'bad_kind'
    END AS reject_reason
FROM (
    SELECT
        * REPLACE (coalesce(variable, 'chuva') AS variable),
        if(is_live, DATE '2024-02-20', end_date) AS resolved_end,
        [trim(code, E' \t\r\n') FOR code IN selection.codes] AS codes
    FROM collect_requests
)
