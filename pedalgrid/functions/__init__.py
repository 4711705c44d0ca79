"""Column expressions for time arithmetic, geometry, strict JSON parsing and the message wire format."""
