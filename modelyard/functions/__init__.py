"""Column expression helpers.

The helpers in ``arrays``, ``hashing``, ``json`` and ``losses`` take and return Spark SQL
expression strings, so they can be nested and passed directly to ``where`` and ``selectExpr``.
``arrow`` converts vector columns to and from NumPy for matrix operations that Spark SQL lacks.
"""
