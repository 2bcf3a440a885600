"""Column expressions: row-level features, validation rules and aggregate formulas."""
