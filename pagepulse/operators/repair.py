"""A second chance for rejected records: fields that their documents give in another form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.functions.json import json_string, parse_json_object
from pagepulse.operators.normalize import normalize_events
from pagepulse.operators.validate import is_valid, one_per_seq
from pagepulse.schemas import EVENT_COLUMNS

# Where else a domain is named, and what may stand there as text.
OTHER_FORMS = T.StructType(
    [
        T.StructField("meta", T.StructType([T.StructField("uri", T.VariantType())])),
        T.StructField("performer", T.StructType([T.StructField("user_is_bot", T.VariantType())])),
        T.StructField("page_id", T.VariantType()),
    ]
)


def repaired_events(raw: DataFrame) -> DataFrame:
    """The raw records that are rejected as they are but complete after a repair.

    Only missing fields are filled: the domain from the page's address, the bot
    flag from the text 'true' or 'false', the page id from text of digits. Times,
    names and titles are never guessed. ``repaired_fields`` names what was filled.
    """
    rejected = one_per_seq(normalize_events(raw, keep=("seq", "value"))).where(~is_valid())
    read = rejected.withColumn("doc", parse_json_object(F.col("value").cast("string"), OTHER_FORMS))
    address, bot, page = (json_string(F.col(f"doc.{c}")) for c in ("meta.uri", "performer.user_is_bot", "page_id"))
    found = {
        "domain": F.nullif(F.lower(F.regexp_extract(address, "://([^/]*)", 1)), F.lit("")),
        "user_is_bot": F.when(F.lower(bot) == "true", True).when(F.lower(bot) == "false", False),
        "page_id": F.when(page.rlike(r"^[0-9]+\z"), page.try_cast("long")),
    }
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNull() & value.isNotNull(), F.lit(c)) for c, value in found.items()]))
    columns = [F.coalesce(c, found[c]).alias(c) if c in found else F.col(c) for c in EVENT_COLUMNS]
    return read.select("seq", *columns, filled.alias("repaired_fields")).where(is_valid())
