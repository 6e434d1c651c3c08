"""Validation of flat events and one-row-per-message de-duplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.schemas import REQUIRED_FIELDS, SEQ_EVENT_COLUMNS


def missing_fields(fields: list[str] = REQUIRED_FIELDS) -> Column:
    """Names of the required fields that are null, in the declared order."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in fields]),
        lambda name: name.isNotNull(),
    )


def is_valid(fields: list[str] = REQUIRED_FIELDS) -> Column:
    """All required fields present. Empty strings count as present."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fields])


def valid_events(events: DataFrame) -> DataFrame:
    """Events carrying every required field.

    A plain conjunction of ``IS NOT NULL`` tests, which Spark pushes into the
    Parquet scan.
    """
    return events.where(is_valid())


def validate_events(events: DataFrame) -> DataFrame:
    """Each distinct message with ``missing_fields`` and ``is_valid`` added."""
    return (
        one_per_seq(events.select(*SEQ_EVENT_COLUMNS))
        .withColumn("missing_fields", missing_fields())
        .withColumn("is_valid", F.size("missing_fields") == 0)
    )


def split_invalid(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``; rejected rows carry ``missing_fields``."""
    valid = events.where(is_valid())
    rejected = events.where(~is_valid()).withColumn("missing_fields", missing_fields())
    return valid, rejected


def rejected_field_counts(validated: DataFrame) -> DataFrame:
    """Per required field, how many distinct invalid messages lack it.

    ``validated`` is the output of ``validate_events``.
    """
    return (
        validated.where(~F.col("is_valid"))
        .select(F.explode("missing_fields").alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
    )


def one_per_seq(df: DataFrame) -> DataFrame:
    """One row per message: drop replayed copies.

    Rows that share a ``seq`` are copies of one message, so a DISTINCT over the
    projected columns (which include ``seq``) keeps exactly one of them.
    Callers project first, so the shuffle carries only the columns they need.
    The shuffle is hashed on ``seq`` alone: it spreads evenly whatever the
    skew of domains or users, and copies are rare, so there is no map-side
    de-duplication to gain; the DISTINCT then runs within each partition.
    """
    if "seq" not in df.columns:
        raise ValueError("one_per_seq needs the seq column")
    return df.repartition("seq").distinct()
