"""The warehouse: dimensions, facts, loads, reports and checks."""
