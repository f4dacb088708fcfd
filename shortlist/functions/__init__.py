"""Column expressions for string validation, number and date parsing, CSV fields and rates."""
