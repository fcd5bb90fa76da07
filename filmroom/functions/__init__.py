"""Column expressions and executor-side NumPy helpers for pixels and vectors."""
