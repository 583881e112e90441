-- uses: plausible_readings
WITH peaks AS (
    SELECT station_code, max(value) AS peak
    FROM plausible_readings
    WHERE variable = 'vazao'
    GROUP BY station_code, year(datetime)
    HAVING count(DISTINCT reading_date) >= 300
), fits AS (
    SELECT
        station_code, count(*) AS years, stddev_samp(peak) * sqrt(6) / pi() AS scale,
        avg(peak) - 0.5772156649 * scale AS centre
    FROM peaks
    GROUP BY station_code
)
SELECT station_code, return_years, years, centre - scale * ln(-ln(1 - 1 / return_years)) AS flow
FROM (SELECT *, unnest([2, 10, 50, 100]) AS return_years FROM fits WHERE years >= 5)
