"""Data-quality checks, profiling, validation and cleaning of the raw tables."""
