"""Reports on the warehouse and on raw readings. Each is a function of DataFrames and parameters."""
