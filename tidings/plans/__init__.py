"""End-to-end jobs. Each public job takes (spark, root, ...) where root is the folder holding
the service's tables, and returns a DataFrame; the logic lives in functions that take and
return DataFrames so they can run on any table of the same shape."""
