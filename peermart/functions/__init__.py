"""Column expressions for numbers, periods and names."""
