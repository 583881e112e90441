-- uses: scan_pool
SELECT * FROM scan_pool
