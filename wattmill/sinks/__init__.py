"""Table writers, the data lake layout, and scratch storage for intermediate results."""
