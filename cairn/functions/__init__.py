"""Column expressions: codecs, geodesy and telemetry arithmetic.

Each function takes and returns ``Column`` objects built from Spark's
built-in functions, so they run inside whole-stage code generation and work
the same on batch and streaming DataFrames.
"""
