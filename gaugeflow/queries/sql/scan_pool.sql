-- uses: listed_series, dedupe_last_wins
SELECT * FROM dedupe_last_wins SEMI JOIN listed_series USING (station_code, variable)
