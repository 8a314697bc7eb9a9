-- uses: load_star
SELECT * FROM load_star
