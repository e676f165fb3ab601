"""Builders for scalar and aggregate Spark SQL expressions.

Feature tables have hundreds of columns. Spark parses a SQL expression in one JVM call, whereas
building the same expression from ``Column`` objects takes dozens, so these helpers accept and
return SQL strings. Pass the result to ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.
"""
