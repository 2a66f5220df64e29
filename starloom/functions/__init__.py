"""Column expressions: money, dates, text and CSV fields."""
