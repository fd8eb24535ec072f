"""NumPy arithmetic that runs inside tasks, on one bounded block of rows at a time."""
