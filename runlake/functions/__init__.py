"""Column helpers: JSON values, Python-compatible number text and display formatting."""
