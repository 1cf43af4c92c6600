"""Column expressions: lenient parsing, calendar parts and retail business rules."""
