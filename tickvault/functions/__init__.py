"""Column expressions shared by the operators: UTC time arithmetic that does not
depend on the session time zone, NaN-aware float tests, and the text formats of
the stored audit files."""
