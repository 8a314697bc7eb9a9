-- uses: all_dimensions
SELECT * FROM all_dimensions
WHERE [if(dimension = 'time', 'time', dimension || 's'), id || '.csv']
    NOT IN (SELECT string_split(object_key, '/')[-2:] FROM transformed_files)
