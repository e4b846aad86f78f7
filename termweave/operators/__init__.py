"""Operators: DataFrame-to-DataFrame steps built from built-in Spark expressions."""
