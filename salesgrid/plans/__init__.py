"""Named jobs.  Each takes a Spark session and the folder holding the source
extracts (plus optional parameters), reads what it needs and returns the
result as a lazy DataFrame with a fixed schema."""
