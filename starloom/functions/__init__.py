"""Column expressions shared by dimensions, facts and reports."""
