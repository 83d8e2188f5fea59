"""Column expressions: parsing, quoting, tokens, number formatting."""
