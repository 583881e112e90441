-- uses: dedupe_last_wins
SELECT *
FROM dedupe_last_wins
WHERE datetime BETWEEN TIMESTAMP '2024-02-19 12:00:00' AND TIMESTAMP '2024-02-20 11:00:00'
