"""Benchmark decontamination: find and remove test passages in training text.

Test items are normalised to words and cut into windows of ten consecutive
words; an item of fewer words is one window. The windows' hashes are broadcast
as a hash set and every window of every document is looked up in it, in one pass
for all lengths. Hits are reduced to one row per document and window before they
get the window's words and items, and are then verified word by word.

Only DataFrame functions are used. Null and empty texts have no words: such an
item matches nothing and such a document is clean. Rows that repeat are judged
alike; rows that share an id but not their text are judged apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.sources.tables import read_table

WINDOW_WORDS = 10
# Window hashes up to which the set is broadcast; beyond, both sides are shuffled.
MAX_BROADCAST_WINDOWS = 5_000_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_AND_GAP = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*)"
SEPARATORS_IN_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"  # of texts whose A-Z are as they were
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def normalised_words(text: Column) -> Column:
    """The words of ``text``: runs of letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _window_hashes(word_hashes: Column, width: Column) -> Column:
    """A hash for each run of ``width`` words, in order; none if there are fewer words."""
    starts = F.sequence(F.lit(1), F.size(word_hashes) - width + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(word_hashes, i, width)))
    return F.when(F.size(word_hashes) >= width, hashes)


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def item_windows(items: DataFrame, item_id: str, text: str, width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the test items: ``window_hash, window_words, item_ids``."""
    words = items.select(F.col(item_id).cast("string").alias("item"), normalised_words(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(1)))
    cut = words.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("start"))
    windows = cut.select("item", F.slice("words", F.col("start"), F.lit(width)).alias("window_words"))
    return windows.groupBy("window_words").agg(F.collect_set("item").alias("item_ids")).select(
        F.xxhash64(_hash_words(F.col("window_words"))).alias("window_hash"), "window_words", "item_ids"
    )


def _with_ranges(verified: DataFrame, width: int) -> DataFrame:
    """Adds ``_ranges``: the word ranges that ``_hits`` cover, overlapping and touching ones joined.

    ``_hits`` is sorted by first word and end. No hit is longer than ``width``,
    so one that begins ``width`` places earlier cannot reach a later hit.
    """
    longest = F.filter("_hits", lambda h, i: ~F.coalesce(F.get("_hits", i + 1)["first"] == h["first"], F.lit(False)))
    reach = F.transform(
        "_longest",
        lambda _, i: F.array_max(F.slice("_longest", F.greatest(i - width + 2, F.lit(1)), F.least(i + 1, F.lit(width)))["last"]),
    )
    places = F.transform("_longest", lambda h, i: F.struct(i.alias("place"), h["first"].alias("first")))
    opening = F.filter(places, lambda p: (p["place"] == 0) | (p["first"] > F.get("_reach", p["place"] - 1)))
    after = lambda k: F.coalesce(F.get("_opening", k + 1)["place"], F.size("_reach"))
    ranges = F.transform(
        "_opening", lambda p, k: F.struct(p["first"].alias("first"), F.get("_reach", after(k) - 1).alias("last"))
    )
    return (
        verified.withColumn("_longest", longest)
        .withColumn("_reach", reach)
        .withColumn("_opening", opening)
        .withColumn("_ranges", ranges)
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = WINDOW_WORDS,
    into: str = "leak",
) -> DataFrame:
    """Every document row with what it shares with the test items.

    Adds the struct ``into``, in place of a column of that name: ``n_words``, the hit word ranges ``ranges`` (first word and
    the one after the last, from 0), ``n_hit`` and the sorted ``item_ids``.
    """
    windows = item_windows(items, item_id, item_text, width)
    sizes = windows.groupBy(F.size("window_words").alias("words")).count().collect()  # at most one row per width
    widths = sorted({width, *(row["words"] for row in sizes)})
    hashes = windows.select("window_hash").distinct()
    if sum(row["count"] for row in sizes) <= MAX_BROADCAST_WINDOWS:
        hashes = F.broadcast(hashes)

    keyed = documents.select(
        F.col(doc_id).alias("_id"),
        F.xxhash64(text).alias("_text"),
        _hash_words(normalised_words(F.col(text))).alias("_hashes"),
    )
    by_width = keyed.select("*", F.explode(F.array(*map(F.lit, widths))).alias("_width"))
    looked_up = by_width.select(
        "_id", "_text", F.posexplode(_window_hashes(F.col("_hashes"), F.col("_width"))).alias("_start", "window_hash")
    )
    found = looked_up.join(hashes, "window_hash", "left_semi")
    places = found.groupBy("_id", "_text", "window_hash").agg(F.collect_set("_start").alias("starts"))
    match = F.struct("window_words", "item_ids", "starts")
    matches = places.join(windows, "window_hash").groupBy("_id", "_text").agg(F.collect_list(match).alias("_matches"))

    rows = documents.select(F.struct("*").alias("_row"), F.col(doc_id).alias("_doc"), F.xxhash64(text).alias("_body"))
    joined = rows.join(matches, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_body") == F.col("_text")), "left")
    split = joined.select("_row", normalised_words(F.col(f"_row.`{text}`")).alias("_words"), "_matches")

    def verify(match: Column) -> Column:
        length = F.size(match["window_words"])
        same = F.filter(match["starts"], lambda s: F.slice("_words", s + 1, length) == match["window_words"])
        hits = F.transform(same, lambda s: F.struct(s.alias("first"), (s + length).alias("last")))
        return F.struct(hits.alias("hits"), match["item_ids"].alias("item_ids"))

    checked = split.select(
        "_row",
        F.size("_words").alias("_n"),
        F.filter(F.transform(F.coalesce("_matches", F.array()), verify), lambda m: F.size(m["hits"]) > 0).alias("_true"),
    )
    verified = checked.select(
        "_row",
        "_n",
        F.array_sort(F.flatten("_true.hits")).alias("_hits"),
        F.array_sort(F.array_distinct(F.flatten("_true.item_ids"))).alias("_items"),
    )
    ranged = _with_ranges(verified, width)
    leak = F.struct(
        F.col("_n").alias("n_words"),
        F.col("_ranges").alias("ranges"),
        F.aggregate("_ranges", F.lit(0), lambda n, r: n + r["last"] - r["first"]).alias("n_hit"),
        F.col("_items").alias("item_ids"),
    )
    kept = [F.col(f"_row.`{name}`") for name in documents.columns if name != into]
    # A filter on ``into`` would be moved below the steps above, and work out all of them anew for each word.
    # Filters stay above an observed table.
    leaks = ranged.select(*kept, leak.alias(into))
    return leaks.observe(f"searched_documents_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("documents"))


def drop_leaking_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any test passage."""
    return find_leaks(documents, items, into="_leak").where(F.col("_leak.n_hit") == 0).select(documents.columns)


def remove_leaked_spans(documents: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """All documents, with the words of test passages cut out of their texts."""
    before = F.regexp_extract(text, f"^{SEPARATORS_IN_CASE}", 0)
    pieces = F.when(F.col("_leak.n_hit") > 0, F.regexp_extract_all(F.col(text), F.lit(WORD_AND_GAP), F.lit(1)))
    starts = F.concat(F.array(F.lit(0)), F.col("_leak.ranges.last"))
    ends = F.concat(F.col("_leak.ranges.first"), F.array(F.size("_pieces")))
    kept = F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice("_pieces", start + 1, end - start)))
    cleaned = F.when(F.col("_leak.n_hit") > 0, F.concat(before, F.array_join(kept, ""))).otherwise(F.col(text))
    found = find_leaks(documents, items, text=text, into="_leak").withColumn("_pieces", pieces)
    return found.withColumn(text, cleaned).select(documents.columns)


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, words shared with benchmark items, and a digest of those items."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("leak.n_words").cast("long").alias("n_words"),
        F.col("leak.n_hit").cast("long").alias("n_hit"),
        F.size("leak.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.item_ids", ","), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"),
    )
