"""Column-expression helpers shared by the operators.

All helpers return :class:`pyspark.sql.Column` objects built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""
