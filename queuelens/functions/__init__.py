"""Column expressions for dates and times, exact rounding and text."""
