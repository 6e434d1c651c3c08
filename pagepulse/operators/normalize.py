"""From topic records to flat, typed events."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.json import default_user_id as user_id_or_zero
from pagepulse.functions.json import coerce_bot_flag, json_string, parse_event_json, parse_json_object
from pagepulse.functions.time import parse_event_time
from pagepulse.operators.validate import one_per_seq
from pagepulse.schemas import FLAT_EVENT_PARSE_SCHEMA, SEQ_EVENT_COLUMNS


_observation_ids = itertools.count()


def _parse_records(raw: DataFrame, keep: list[Column], doc: Column) -> DataFrame:
    """Parse each record once, with record counts observed for monitoring.

    The observed-metrics node also keeps later filters on parsed fields above
    the parse, so each payload is parsed once rather than once per predicate.
    """
    parsed = raw.select(*keep, doc.alias("doc"))
    return parsed.observe(
        f"parsed_records_{next(_observation_ids)}",
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("doc").isNull()).alias("not_objects"),
    )


def decode_payload(raw: DataFrame, column: str = "value") -> DataFrame:
    """Topic records without their key, and with the binary payload as its UTF-8 text, unchanged."""
    return raw.drop("key").withColumn(column, F.col(column).cast("string"))


def normalize_columns(doc: Column) -> list[Column]:
    """The seven event columns of a parsed page-creation document.

    Fields are read by exact-case path; a missing field, JSON null or a value
    of the wrong JSON type nulls that field only, and text that is not a JSON
    object nulls all of them. ``user_id`` defaults to 0.
    """
    return [
        parse_event_time(json_string(doc["meta"]["dt"])).alias("event_time"),
        json_string(doc["meta"]["domain"]).alias("domain"),
        json_string(doc["performer"]["user_text"]).alias("user_name"),
        user_id_or_zero(doc["performer"]["user_id"]).alias("user_id"),
        coerce_bot_flag(doc["performer"]["user_is_bot"]).alias("user_is_bot"),
        doc["page_id"].alias("page_id"),
        json_string(doc["page_title"]).alias("page_title"),
    ]


def normalize_events(
    raw: DataFrame, text_column: str = "value", keep: tuple[str, ...] = ("seq",), with_event_id: bool = False
) -> DataFrame:
    """Parse and flatten raw documents to the seven event columns.

    Never drops a record; ``keep`` columns (by default ``seq``) pass through.
    The payload may be binary or text. ``with_event_id`` adds ``event_id``, the
    id its source gave the event; null if that is absent, empty or not a string.
    """
    text = F.col(text_column).cast("string")
    # The fields are then cheap struct accesses of the parsed document.
    parsed = _parse_records(raw, [F.col(c) for c in keep], parse_event_json(text))
    event_id = F.nullif(json_string(F.col("doc")["meta"]["id"]), F.lit("")).alias("event_id")
    return parsed.select(
        *[F.col(c) for c in keep], *([event_id] if with_event_id else []), *normalize_columns(F.col("doc"))
    )


def normalize_records(raw: DataFrame) -> DataFrame:
    """One normalised event per distinct raw topic record (replays dropped)."""
    return one_per_seq(normalize_events(raw).select(*SEQ_EVENT_COLUMNS))


def event_time_texts(raw: DataFrame) -> DataFrame:
    """``seq, dt_text, event_time`` for records whose ``meta.dt`` is a JSON string."""
    parsed = _parse_records(raw, [F.col("seq")], parse_event_json(F.col("value").cast("string")))
    rows = parsed.select("seq", json_string(F.col("doc")["meta"]["dt"]).alias("dt_text")).where(F.col("dt_text").isNotNull())
    return one_per_seq(rows).withColumn("event_time", parse_event_time("dt_text"))


def flat_event_columns(doc: Column) -> list[Column]:
    """The seven event columns of a parsed flat event document."""
    return [
        parse_event_time(json_string(doc["event_time"])).alias("event_time"),
        json_string(doc["domain"]).alias("domain"),
        json_string(doc["user_name"]).alias("user_name"),
        doc["user_id"].alias("user_id"),
        coerce_bot_flag(doc["user_is_bot"]).alias("user_is_bot"),
        doc["page_id"].alias("page_id"),
        json_string(doc["page_title"]).alias("page_title"),
    ]


def read_event_values(records: DataFrame, default_user_id: bool = False, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Flat JSON event records to the ``keep`` columns plus the seven typed columns.

    With ``default_user_id`` an absent ``user_id`` becomes 0, as the consumer
    stores it.
    """
    doc = parse_json_object(F.col("value").cast("string"), FLAT_EVENT_PARSE_SCHEMA)
    parsed = _parse_records(records, [F.col(c) for c in keep], doc)
    cols = flat_event_columns(F.col("doc"))
    if default_user_id:
        cols[3] = user_id_or_zero(cols[3]).alias("user_id")
    return parsed.select(*keep, *cols)
