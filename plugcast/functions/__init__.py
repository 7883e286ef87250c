"""Column expressions for cell parsing, wall-clock time, calendar features and error metrics."""
