"""Column expressions: parsing, feature definitions, trees, score scales and metric terms."""
