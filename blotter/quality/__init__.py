"""Data quality checks on source data before a load and on stored tables after it."""
