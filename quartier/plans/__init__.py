"""Jobs: each takes a SparkSession and the folder of listing tables and returns a DataFrame."""
