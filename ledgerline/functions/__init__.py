"""Column expressions: hashes, text rules, keys and identifiers."""
