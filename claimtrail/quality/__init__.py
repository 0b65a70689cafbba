"""Data quality checks for builds and audits of their input data."""
