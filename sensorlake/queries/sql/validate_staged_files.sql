-- uses: all_files AS sensor_files, file_verdicts
SELECT * FROM file_verdicts
