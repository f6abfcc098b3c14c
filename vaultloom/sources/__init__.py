"""Data sources and sinks: text objects, Parquet inputs and catalog tables."""
