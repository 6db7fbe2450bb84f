"""Column expressions: text parsing, calendar arithmetic and special functions.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation with no Python on the executors.
"""
