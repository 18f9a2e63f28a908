"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings for use in ``selectExpr``, ``where`` or
``pyspark.sql.functions.expr``. A rule set compiles to thousands of expression nodes, and a string
reaches the JVM in one call, whereas a ``Column`` tree needs several calls per node.
"""
