"""Column expressions for measures, timestamps and message payloads."""
