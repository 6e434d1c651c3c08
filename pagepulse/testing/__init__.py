"""Helpers for checking Spark results against an independent SQL engine."""
