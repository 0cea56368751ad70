"""Archive profiling and data quality checks for selecting template days."""
