"""Column expressions shared by the operators: rounding, dates, filters, statistics."""
