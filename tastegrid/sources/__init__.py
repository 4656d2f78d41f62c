"""I/O for input tables, rating files, saved results and scratch storage."""
