"""Column expressions for text, raw fields, clock times and arithmetic, plus array helpers."""
