-- uses: plausible_readings
SELECT station_code, reading_date, avg(value) AS flow
FROM plausible_readings
WHERE variable = 'vazao'
GROUP BY ALL
