"""Scalar Spark SQL expression builders.

Each function takes Spark SQL expression strings and returns one, for use in ``selectExpr``, ``where`` or ``F.expr``.
The expressions use only built-in functions, so they run inside the JVM, and an entire rule is sent to Spark in one
call rather than one call per expression node.
"""
