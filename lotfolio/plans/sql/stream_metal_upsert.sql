-- uses: metal_refresh
SELECT * FROM metal_refresh
