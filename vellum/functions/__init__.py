"""Column-level helpers shared by the operators: repeatable draws, missing-value
tests, small-result statistics and distributed order statistics."""
