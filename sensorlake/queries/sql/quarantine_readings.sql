-- uses: judged_readings
SELECT file_name, line_no, reason, bad_column, bad_value FROM judged_readings WHERE reason IS NOT NULL
