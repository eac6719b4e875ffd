"""Column expressions for text parsing, field geometry and yardage distributions."""
