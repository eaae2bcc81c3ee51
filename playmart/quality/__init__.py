"""Data-quality checks that return the rows or values violating a rule."""
