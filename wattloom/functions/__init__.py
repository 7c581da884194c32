"""Column expressions for text parsing, timestamp arithmetic, calendar features and safe numeric operations."""
