"""Column expressions for value-level and row-level rules."""
