"""Jobs: each takes a Spark session and the folder of tables and returns a DataFrame."""
