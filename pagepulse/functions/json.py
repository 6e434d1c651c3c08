"""JSON expressions for topic payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.functions.time import EVENT_TIME_JSON_FORMAT
from pagepulse.schemas import EVENT_COLUMNS, RAW_DOCUMENT_PARSE_SCHEMA

# Reader options: JSON as the standard has it, without single-quoted strings or NaN.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Takes documents of any depth and with numbers and strings of any length.
UNLIMITED_JSON_OPTIONS = STRICT_JSON_OPTIONS | dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_text(text: Column | str) -> Column:
    """True when ``text`` is exactly one well-formed JSON value of any kind.

    White space around the value is allowed. The text is placed in two arrays,
    ``[text,0]`` and ``[0,text]``, and each must hold exactly two elements: text
    with anything after its value, or that closes the array early, fails at
    least one of them.
    """
    text = _col(text)
    return F.coalesce(_stays_open(text) & (_elements(F.lit("[0,"), text, F.lit("]")) == 2), F.lit(False))


def _elements(*parts: Column) -> Column:
    return F.size(F.from_json(F.concat(*parts), "array<string>", STRICT_JSON_OPTIONS))


def _stays_open(text: Column) -> Column:
    """Whether an array around ``text`` is still open after it: a text that closes it hides what follows."""
    return _elements(F.lit("["), text, F.lit(",0]")) == 2


def is_json_object(text: Column | str) -> Column:
    """True when ``text`` is exactly one well-formed JSON object, however deep or long.

    As in ``is_json_text``, the text is placed in two arrays; no value in them is read.
    """
    text = _col(text)
    objects = lambda *parts: F.size(F.from_json(F.concat(*parts), "array<struct<unread:boolean>>", UNLIMITED_JSON_OPTIONS))
    alone = (objects(F.lit("["), text, F.lit(",{}]")) == 2) & (objects(F.lit("[{},"), text, F.lit("]")) == 2)
    return F.coalesce(F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & alone, F.lit(False))


def json_string(value: Column) -> Column:
    """Text of a VARIANT holding a JSON string; null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))


def parse_event_json(text: Column | str) -> Column:
    """A raw page-creation document parsed to its nested declared fields."""
    return parse_json_object(text, RAW_DOCUMENT_PARSE_SCHEMA)


def default_user_id(user_id: Column | str) -> Column:
    """A missing performer id becomes 0, the id shared by all anonymous users."""
    return F.coalesce(_col(user_id), F.lit(0).cast("long"))


def coerce_bot_flag(flag: Column | str) -> Column:
    """The bot flag as a boolean; text and numbers are not flags and give null."""
    c = _col(flag)
    return F.when(F.schema_of_variant(c) == F.lit("BOOLEAN"), F.variant_get(c, "$", "boolean"))


def parse_json_object(text: Column | str, schema: T.StructType) -> Column:
    """Parse JSON object text into ``schema``; any other text gives null fields.

    The text is read as the only element of an array, which rules out anything
    after the object but a bracket that closes the array. Only texts in which a
    brace is followed by one are checked for that.
    """
    text = _col(text)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), STRICT_JSON_OPTIONS)
    alone = ~text.rlike(r"\}[ \t\r\n]*\]") | _stays_open(text)
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & (F.size(parsed) == 1) & alone, parsed[0])


def encode_event_json(columns: list[str] | None = None) -> Column:
    """One flat event as compact JSON text, null fields left out.

    Members follow ``columns`` (the seven event columns by default); the time is
    written as UTC text with milliseconds and a literal 'Z'.
    """
    columns = columns or EVENT_COLUMNS
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"timestampFormat": EVENT_TIME_JSON_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"},
    )
