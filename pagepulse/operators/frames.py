"""Producer-side filters on received feed frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.json import is_json_text


def keep_message_frames(frames: DataFrame) -> DataFrame:
    """Frames whose type is exactly 'message'."""
    return frames.where(F.col("event") == F.lit("message"))


def keep_valid_json(frames: DataFrame) -> DataFrame:
    """Frames whose body is one well-formed JSON value; no schema check."""
    return frames.where(is_json_text("data"))


def land_feed_frames(frames: DataFrame) -> DataFrame:
    """Bodies of JSON message frames as raw-stream rows ``(seq, value)``.

    No de-duplication: a frame received again is landed again.
    """
    return keep_valid_json(keep_message_frames(frames)).select("seq", F.col("data").alias("value"))
