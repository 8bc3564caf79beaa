"""Column expressions: parsing, exact rounding, labels and time keys."""
