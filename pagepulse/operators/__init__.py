"""Relational operators over event DataFrames.

Each operator takes and returns a DataFrame and is built only from Spark's
DataFrame API, so Catalyst can push filters into scans, prune columns and
combine partial aggregates before every shuffle.
"""
