-- uses: all_files
-- The staged files that are not loaded yet.
SELECT * FROM all_files WHERE starts_with(object_key, 'files/new/')
