"""Column expressions: predicates, time arithmetic, labels and model formulas."""
