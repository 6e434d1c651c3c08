"""Column expressions used inside the jobs: JSON, time and response shaping.

Every function here returns a ``Column`` built from Spark's built-in functions,
so it stays inside whole-stage code generation; none of them is a Python UDF.
"""
