-- uses: reading_quality_flags, rating_curve_fit, nearest_rain_gauges
WITH days AS (
    SELECT
        station_code, reading_date,
        avg(value) FILTER (variable = 'vazao') AS measured,
        avg(value) FILTER (variable = 'cota') AS stage,
        sum(value) FILTER (variable = 'chuva') AS rain
    FROM plausible_readings
    ANTI JOIN reading_quality_flags USING (station_code, variable, datetime)
    GROUP BY ALL
), calendar AS (
    SELECT
        station_code,
        min(reading_date) + unnest(range(max(reading_date) - min(reading_date) + 1))::INTEGER
            AS reading_date
    FROM days JOIN stations USING (station_code)
    WHERE measured IS NOT NULL AND station_type = 'fluviometrica'
    GROUP BY station_code
), flows AS (
    SELECT
        station_code, reading_date, measured,
        coalesce(
            measured,
            if(stage BETWEEN min_stage AND max_stage, coefficient * stage ** exponent, NULL)
        ) AS known,
        if(known IS NULL, NULL, reading_date) AS known_on
    FROM calendar
    LEFT JOIN days USING (station_code, reading_date)
    LEFT JOIN rating_curve_fit USING (station_code)
), flanked AS (
    SELECT
        *,
        max(known_on) OVER back AS opens, last_value(known IGNORE NULLS) OVER back AS opening,
        min(known_on) OVER ahead AS closes, last_value(known IGNORE NULLS) OVER ahead AS closing
    FROM flows
    WINDOW
        back AS (PARTITION BY station_code ORDER BY reading_date),
        ahead AS (PARTITION BY station_code ORDER BY reading_date DESC)
), nearby AS (
    SELECT
        gauge.station_code, reading_date,
        arg_min(rain, gauge_rank) AS rain_mm, arg_min(gauge_code, gauge_rank) AS gauge_code
    FROM nearest_rain_gauges gauge JOIN days ON days.station_code = gauge_code
    WHERE rain IS NOT NULL
    GROUP BY ALL
)
SELECT
    station_code, reading_date,
    CASE
        WHEN known IS NOT NULL THEN known
        WHEN closes - opens <= 8
            THEN opening + (closing - opening) * (reading_date - opens) / (closes - opens)
    END AS flow,
    CASE
        WHEN measured IS NOT NULL THEN 'measured'
        WHEN known IS NOT NULL THEN 'rated'
        WHEN closes - opens <= 8 THEN 'interpolated'
        ELSE 'missing'
    END AS flow_source,
    rain_mm, gauge_code
FROM flanked LEFT JOIN nearby USING (station_code, reading_date)
