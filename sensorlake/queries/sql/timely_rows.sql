-- uses: clean_rows
-- The clean readings that were staged less than 72 hours after they were measured.
SELECT * FROM clean_rows WHERE staged_at >= ts AND staged_at < ts + INTERVAL 72 HOUR
