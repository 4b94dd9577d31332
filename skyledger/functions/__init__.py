"""Column expressions: time parsing, delay arithmetic, labels and search predicates.

Everything here is built from ``pyspark.sql.functions`` so it runs inside
whole-stage code generation on the executors.
"""
