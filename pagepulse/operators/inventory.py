"""The fields that the feed's documents really carry.

The fields come from the documents, not from a declared schema, so a new field,
a field that changes its type and one that stopped coming all show.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.json import is_json_object
from pagepulse.operators.validate import one_per_seq

# What follows a field's name in an outline, and the type it stands for.
JSON_TYPES = {
    "#{": "object", "#[": "array", "#": "string", "##": "number", "#t": "boolean", "#f": "boolean", "#n": "null",
}


def document_outline(text: Column) -> Column:
    """A JSON object without its values, so that documents with the same fields mostly have the same outline.

    White space, colons and strings are left out, names get a ``#`` after them,
    and numbers become one: ``{"a": 1, "b": "x"}`` is ``{"a"##,"b"#}``.
    """
    # Other escapes for backslashes and quotes, so that a string ends at the next quote.
    plain = F.replace(F.replace(text, F.lit(r"\\"), F.lit(r"\u005c")), F.lit(r"\""), F.lit(r"\u0022"))
    names = F.regexp_replace(plain, r'("[^"]*+")\s*+:|"[^"]*+"|\s++', "$1")
    return F.regexp_replace(names, r'("[^"]*+")|-?[0-9][-+.0-9eE]*+', "$1#")


def outline_fields(outline: Column) -> Column:
    """``path, json_type`` of each field in an outline; those inside arrays are left out, and a repeated name counts once."""

    def field(token: Column) -> Column:
        kind = F.substring_index(token, '"', -1)
        quoted = F.substring(token, F.lit(1), F.length(token) - F.length(kind))
        unescaped = F.get(F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<string>"), F.lit(0))
        name = F.when(quoted.contains("\\"), unescaped).otherwise(F.replace(quoted, F.lit('"'), F.lit("")))
        return F.struct(name.alias("name"), kind.alias("kind"))

    def state(path: Column, inside: Column, found: Column) -> Column:
        """The open objects, the open brackets of what is left out, and the fields so far."""
        return F.struct(path.alias("path"), inside.alias("inside"), found.alias("found"))

    def step(now: Column, token: Column) -> Column:
        path, kind = F.concat(now.path, F.array(token["name"])), token["kind"]
        opens, closes = kind.rlike(r"[\[{]$").cast("int"), kind.isin("]", "}").cast("int")
        known = F.exists(now.found, lambda f: (F.size(f.path) == F.size(path)) & (f.path == path))
        json_type = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))[kind]
        found = F.concat(now.found, F.array(F.struct(path.alias("path"), json_type.alias("json_type"))))
        return (
            F.when(now.inside != 0, state(now.path, now.inside + opens - closes, now.found))
            .when(closes == 1, state(F.slice(now.path, F.lit(1), F.greatest(F.size(now.path) - 1, F.lit(0))), now.inside, now.found))
            .when(known, state(now.path, opens, now.found))
            .when(kind == "#{", state(path, now.inside, found))
            .otherwise(state(now.path, opens, found))
        )

    tokens = F.regexp_extract_all(outline, F.lit(r'"[^"]*+"#[#tfn\[{]?|[\[\]{}]'), F.lit(0))
    nothing = F.array().cast("array<string>"), F.lit(-1), F.array().cast("array<struct<path:array<string>,json_type:string>>")
    return F.aggregate(F.transform(tokens, field), state(*nothing), step, lambda end: end.found)


def field_inventory(records: DataFrame) -> DataFrame:
    """``path, json_type, record_count, first_time, last_time`` of the fields in ``records``.

    ``records`` has ``seq, message_time`` and the document as UTF-8 bytes in
    ``value``. Records are counted by the outline of their documents first, so
    fields are listed once for each outline and not once for each record.
    """
    text = F.try_validate_utf8(F.col("value").cast("string"))
    outlines = one_per_seq(records.select("seq", "message_time", F.when(is_json_object(text), document_outline(text)).alias("outline")))
    counted = outlines.groupBy("outline").agg(
        F.count(F.lit(1)).alias("records"), F.min("message_time").alias("first"), F.max("message_time").alias("last")
    )
    # The outer form: the other one puts a filter on the fields below the count, where it would list them for each record.
    listed = counted.select("records", "first", "last", F.inline_outer(outline_fields(F.col("outline"))))
    return listed.where(F.col("path").isNotNull()).groupBy("path", "json_type").agg(
        F.sum("records").alias("record_count"), F.min("first").alias("first_time"), F.max("last").alias("last_time")
    )
