"""Column expressions for object keys, status codes, timestamps and CSV lines."""
