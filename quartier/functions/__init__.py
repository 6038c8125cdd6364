"""Column expressions: text cleaning and vector arithmetic."""
