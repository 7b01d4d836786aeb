"""Scalar expression builders that accept column names or Spark SQL expressions as strings."""
