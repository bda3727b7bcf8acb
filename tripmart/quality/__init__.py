"""Data quality checks, profiling, and audits of loads, fares and stored history."""
