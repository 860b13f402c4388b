"""Query plan utilities shared by the operators: skew-safe joins, checkpointing and running totals."""
