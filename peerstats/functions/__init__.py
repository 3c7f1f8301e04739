"""Column-level rules: each function takes and returns a Column expression."""
