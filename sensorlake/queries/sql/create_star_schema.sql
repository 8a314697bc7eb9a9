SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS column_no,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type) END AS data_type,
    ends_with(column_name, '_id') AS in_key, CAST(0 AS BIGINT) AS row_count
FROM information_schema.columns
WHERE table_name IN ('dim_sensor', 'dim_location', 'dim_time', 'fact_concentration', 'fact_temperature')
