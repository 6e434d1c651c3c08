"""Fill-in-the-middle texts: documents cut at two line breaks and put in another order.

A model that is to fill gaps is trained on texts whose middle comes last. The
prefix, the suffix and the middle each follow a mark; either the prefix or the
suffix comes first.

The lines of a text are kept in a skip list. Each lane above the lowest holds
every eighth node of the one below, with the lines and the code points up to
its next node, so the place of any line is found by going along a few nodes of
each lane.

Where a text is cut follows from its id, so it is cut alike in every run. Null
and empty texts, and those that already hold a mark, stay as they are; a null
text gives an empty one. Rows that repeat are cut alike. A column that has the
name of the result is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.sources.tables import read_table

LANE_STEP = 8
SEED = 7
CUT_PERCENT = 100  # of the texts; the others stay plain
SUFFIX_FIRST_PERCENT = 50  # of the texts that are cut


@dataclass(frozen=True)
class Marks:
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class LineSkipList:
    """The lines of a text, found by their number."""

    def __init__(self, text: str):
        lengths = [len(line) + 1 for line in text.split("\n")]
        lengths[-1] -= 1  # no line break ends the last line
        if not lengths[-1]:
            lengths.pop()
        self.size = len(lengths)
        self.lanes = [([1] * self.size, lengths)]
        while len(self.lanes[-1][0]) > LANE_STEP:
            self.lanes.append(tuple(_express(widths) for widths in self.lanes[-1]))

    def offset(self, rank: int) -> int:
        """The code points before line number ``rank``, counted from 0; all of them for the number of lines."""
        node = passed = chars = 0
        for lines, code_points in reversed(self.lanes):
            node *= LANE_STEP
            while node < len(lines) and passed + lines[node] <= rank:
                passed += lines[node]
                chars += code_points[node]
                node += 1
        return chars


def _express(widths: list[int]) -> list[int]:
    return [sum(widths[node : node + LANE_STEP]) for node in range(0, len(widths), LANE_STEP)]


def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """The number of lines, and the code points before each of the two cuts that the drawn numbers fall on."""
    rows = []
    for text, *drawn in zip(texts, one, other):
        lines = LineSkipList(text.as_py())
        first, second = sorted(number.as_py() % (lines.size + 1) for number in drawn)
        rows.append((lines.size, lines.offset(first), lines.offset(second)))
    columns = zip(*rows) if rows else [[]] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["lines", "first", "second"])


def drawn_numbers(key: Column, seed: int, count: int) -> list[Column]:
    """``count`` numbers (eight at most) of 32 bits that follow from ``key`` and ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(count)]


def fill_in_middle(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    into: str = "fim",
    seed: int = SEED,
    cut_percent: int = CUT_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    marks: Marks = Marks(),
) -> DataFrame:
    """``documents`` with the struct ``into``.

    It holds the new text as ``output``, its ``form`` (``psm``: prefix first,
    ``spm``: suffix first, or ``plain``), the number of ``lines``, and the code
    points of prefix and middle (null if plain).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    cuts = F.arrow_udf(_cuts, "struct<lines:long,first:long,second:long>")
    one, other, cut, order = drawn_numbers(F.col(doc_id), seed, 4)
    marked = F.contains(body, F.lit(marks.prefix)) | F.contains(body, F.lit(marks.suffix)) | F.contains(body, F.lit(marks.middle))
    plain = (body == "") | marked | (cut % 100 >= cut_percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    found = documents.select(
        *[F.col(f"`{name}`") for name in documents.columns if name != into],
        body.alias("_body"), form.alias("_form"), cuts(body, one, other).alias("_cut"),
    )
    first, second = F.col("_cut.first"), F.col("_cut.second")
    prefix = F.concat(F.lit(marks.prefix), F.substring("_body", 1, first.cast("int")))
    middle = F.concat(F.lit(marks.middle), F.substring("_body", (first + 1).cast("int"), (second - first).cast("int")))
    suffix = F.concat(F.lit(marks.suffix), F.substring("_body", (second + 1).cast("int"), F.length("_body")))
    output = (
        F.when(F.col("_form") == "plain", F.col("_body"))
        .when(F.col("_form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle))
    )
    is_cut = F.col("_form") != "plain"
    fim = F.struct(
        output.alias("output"),
        F.col("_form").alias("form"),
        F.col("_cut.lines").alias("lines"),
        F.when(is_cut, first).alias("prefix_chars"),
        F.when(is_cut, second - first).alias("middle_chars"),
    )
    return found.withColumn(into, fim).drop("_body", "_form", "_cut")


def restored_text(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that ``output`` was made from."""
    # Texts that hold a mark are never cut, so these are all marks there are: four parts, the first empty.
    any_mark = "|".join(rf"\Q{mark}\E" for mark in (marks.prefix, marks.suffix, marks.middle))
    parts = F.split(output, any_mark)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut, and digests of the new text and of the text restored from it."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    output, form = F.col("fim.output"), F.col("fim.form")
    return fill_in_middle(documents).select(
        "doc_id",
        F.col("fim.lines").alias("n"),
        form.alias("form"),
        "fim.prefix_chars",
        "fim.middle_chars",
        F.sha2(output.cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text(output, form).cast("binary"), 256).alias("restored_sha256"),
    )
