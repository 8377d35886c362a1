"""Column-to-column functions, all built from Spark SQL expressions."""
