"""Network metrics, implemented as functions that take graphs and DataFrames and return DataFrames."""
