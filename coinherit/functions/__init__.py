"""Column expressions, and NumPy routines that tasks apply to record batches."""
