"""Column expressions for statement cells and fact values.

Everything here returns a ``Column`` built from built-in Spark functions, so it runs inside
whole-stage code generation on the executors; no Python runs per row.
"""
