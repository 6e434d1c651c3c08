"""Schemas and column names shared by every job.

An event is seven typed columns plus ``seq``, the arrival order of the message
that carried it. Larger ``seq`` means later arrival; it decides which event wins
on a key ("last write wins"), whatever the events' own timestamps say.
"""

from pyspark.sql import types as T

# The seven event columns, in the order they are published.
EVENT_COLUMNS = [
    "event_time",
    "domain",
    "user_name",
    "user_id",
    "user_is_bot",
    "page_id",
    "page_title",
]

# Fields an event must carry to be stored; user_id is defaulted to 0 instead.
REQUIRED_FIELDS = [
    "event_time",
    "domain",
    "user_name",
    "user_is_bot",
    "page_id",
    "page_title",
]

# seq first, then the seven event columns.
SEQ_EVENT_COLUMNS = ["seq", *EVENT_COLUMNS]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("domain", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_is_bot", T.BooleanType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("page_title", T.StringType()),
    ]
)

# Nested page-creation document as published on the raw topic. Text leaves are
# read as VARIANT so that a value of the wrong JSON type can be told apart from
# a string and nulled, instead of being turned into its JSON text.
RAW_DOCUMENT_PARSE_SCHEMA = T.StructType(
    [
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("id", T.VariantType()),
                    T.StructField("dt", T.VariantType()),
                    T.StructField("domain", T.VariantType()),
                ]
            ),
        ),
        T.StructField(
            "performer",
            T.StructType(
                [
                    T.StructField("user_text", T.VariantType()),
                    T.StructField("user_id", T.LongType()),
                    T.StructField("user_is_bot", T.VariantType()),
                ]
            ),
        ),
        T.StructField("page_id", T.LongType()),
        T.StructField("page_title", T.VariantType()),
    ]
)

# Flat event document as published on the event topic.
FLAT_EVENT_PARSE_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.VariantType()),
        T.StructField("domain", T.VariantType()),
        T.StructField("user_name", T.VariantType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_is_bot", T.VariantType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("page_title", T.VariantType()),
    ]
)

# Topic records: raw and flat topics share this layout.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic_part", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("message_time", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

FEED_FRAME_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("frame_id", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

HOURLY_STATS_SCHEMA = T.StructType(
    [
        T.StructField("time_start", T.TimestampType()),
        T.StructField("time_end", T.TimestampType()),
        T.StructField("bots_only", T.BooleanType()),
        T.StructField("statistics", T.MapType(T.StringType(), T.LongType())),
    ]
)
