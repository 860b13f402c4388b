"""Built-in queries over a directory of input tables; see :mod:`tiescope.sources.tables` for the schemas.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or a model
also take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
If a query can be expressed in plain SQL, the equivalent SQL is defined as a constant after it.
"""
