"""Column expressions: text and JSON parsing, CSV fields, money and date arithmetic."""
