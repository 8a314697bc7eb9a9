-- Every staged file, waiting or retired.
SELECT object_key, string_split(object_key, '/')[-1] AS file_name, csv_text FROM staged_files
