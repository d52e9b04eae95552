"""Column expressions: the missing rule, text, date and test statistics."""
