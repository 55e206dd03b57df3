"""Data sources and sinks: landing inputs, the lake, CSV files and databases."""
