"""Column expressions and the vectorized kernels that run on executors."""
