"""Column builders shared by the operators.

Each helper returns a ``pyspark.sql.Column`` made of built-in expressions,
so predicates stay inside whole-stage code generation and, where they
compare a bare column with a literal, reach the Parquet scan.
"""
