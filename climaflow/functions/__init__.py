"""Column expressions: JSON field access, calendar dates, display text and export."""
