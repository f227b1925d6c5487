"""Column expressions: time keys, station names, distances and CSV line typing.

Every function returns a ``Column`` built from Spark's built-in expressions, so
it runs inside whole-stage code generation and never leaves the JVM.
"""
