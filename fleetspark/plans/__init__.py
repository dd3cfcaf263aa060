"""Jobs: each takes a SparkSession and a folder of snapshot tables and returns a DataFrame."""
