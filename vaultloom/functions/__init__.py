"""Column expressions for hash keys and time-zone-independent timestamp arithmetic."""
