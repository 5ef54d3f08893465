"""Column expressions and small reusable building blocks."""
