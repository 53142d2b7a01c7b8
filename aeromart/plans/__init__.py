"""Read-only queries. Each takes a SparkSession and a source, and returns a DataFrame."""
