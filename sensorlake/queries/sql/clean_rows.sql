-- uses: judged_readings
-- The raw readings without a fault, with numeric measures.
SELECT * FROM judged_readings WHERE reason IS NULL
