"""Analytics jobs. Each takes a SparkSession and the location of a stored star schema, and returns a DataFrame."""
