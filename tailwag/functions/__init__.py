"""Column expressions: calendar parts, flags, cyclic encodings, pricing rules and labels.

Each function takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so they stay inside whole-stage code generation.
"""
