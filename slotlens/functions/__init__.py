"""Column expressions: time arithmetic, classifiers and labels."""
