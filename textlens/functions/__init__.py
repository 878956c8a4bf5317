"""Column expressions for text and HTML."""
