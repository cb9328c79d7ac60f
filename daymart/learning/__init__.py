"""Models trained on warehouse data using Spark MLlib and DataFrame aggregations."""
