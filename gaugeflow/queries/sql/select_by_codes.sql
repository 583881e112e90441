-- uses: listed_series
SELECT * FROM stations WHERE station_code IN (SELECT station_code FROM listed_series)
