"""Column expressions for money, wall-clock time and handling non-finite numbers."""
