"""Column expressions for the lending rules, with supporting text, date and JSON helpers."""
