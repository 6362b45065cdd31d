"""Column expressions. Nothing in this package triggers a shuffle or performs I/O."""
