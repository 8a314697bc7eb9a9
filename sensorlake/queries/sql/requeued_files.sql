-- uses: all_files
-- The files that wait once the retired ones are put back, each in place of a waiting one with its name.
SELECT * FROM all_files
WHERE starts_with(object_key, 'files/new/') OR starts_with(object_key, 'files/processed/')
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY starts_with(object_key, 'files/new/')) = 1
