"""Data quality checks and profiling for staging, and audits of the stored tables."""
