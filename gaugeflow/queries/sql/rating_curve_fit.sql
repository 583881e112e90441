-- uses: plausible_readings
SELECT
    station_code, count(*) AS pairs,
    exp(regr_intercept(ln(flow.value), ln(stage.value))) AS coefficient,
    regr_slope(ln(flow.value), ln(stage.value)) AS exponent,
    regr_r2(ln(flow.value), ln(stage.value)) AS r_squared,
    min(stage.value) AS min_stage, max(stage.value) AS max_stage
FROM plausible_readings stage JOIN plausible_readings flow USING (station_code, datetime)
WHERE stage.variable = 'cota' AND flow.variable = 'vazao' AND stage.value > 0 AND flow.value > 0
GROUP BY station_code
HAVING count(*) >= 30 AND count(DISTINCT stage.value) > 1 AND count(DISTINCT flow.value) > 1
