"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so that they run inside
whole-stage code generation; none needs a Python UDF.
"""
