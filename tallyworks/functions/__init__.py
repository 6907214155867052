"""Column expressions for strict text parsing. Malformed input returns null instead of raising an error."""
