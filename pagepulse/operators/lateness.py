"""Late events: what a watermarked streaming rollup misses, and how late events are.

Events are taken in arrival (``seq``) order. Each event's watermark is the
largest event time among events that arrived before it, minus the delay. An
event is late when its hour ended at or before that watermark.

The running maximum is computed without moving all rows through one task.
``seq`` is cut into blocks of equal width. Events have distinct whole numbers,
so a block never holds more events than it is wide, however they are spread.
Each block gets a running maximum of its own, and what came before it is found
in the same way from the blocks' maxima, level by level, until few are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.time import MICROS_PER_HOUR, hour_floor
from pagepulse.operators.validate import one_per_seq

ROWS_PER_BLOCK = 2_000_000
LAST_BLOCKS = 1 << 22  # maxima that one task may put in order


def seq_block(seq: str, width: int) -> Column:
    """The block of ``width`` consecutive numbers that ``seq`` falls in."""
    return F.expr(f"`{seq}` div {int(width)}L")


def _earlier_maxima(maxima: DataFrame, numbers: int) -> DataFrame:
    """``block, earlier``: the largest ``latest`` of all smaller blocks.

    ``numbers`` is how many different values ``block`` can have.
    """
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    if numbers <= LAST_BLOCKS:
        return maxima.select("block", F.max("latest").over(before).alias("earlier"))
    grouped = maxima.withColumn("group", seq_block("block", LAST_BLOCKS))
    groups = grouped.groupBy(F.col("group").alias("block")).agg(F.max("latest").alias("latest"))
    earlier = _earlier_maxima(groups, numbers // LAST_BLOCKS).withColumnsRenamed({"block": "group", "earlier": "outside"})
    within = Window.partitionBy("group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = grouped.withColumn("inside", F.max("latest").over(within))
    return inside.join(earlier, "group").select("block", F.greatest("inside", "outside").alias("earlier"))


def late_events(events: DataFrame, delay_minutes: int = 10, rows_per_range: int = ROWS_PER_BLOCK) -> DataFrame:
    """``seq, event_time, domain, user_is_bot, watermark`` of each late event."""
    rows = events.select("seq", "event_time", "domain", "user_is_bot", seq_block("seq", rows_per_range).alias("block"))
    maxima = rows.groupBy("block").agg(F.max("event_time").alias("latest"))
    earlier = _earlier_maxima(maxima, (1 << 64) // rows_per_range)

    within = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    # Copies share their block, so one shuffle serves their removal and the running maximum.
    seen = rows.repartition("block").distinct().withColumn("in_block", F.max("event_time").over(within)).join(earlier, "block")
    watermark = F.greatest("in_block", "earlier") - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    hour_end_micros = F.unix_micros(hour_floor("event_time")) + F.lit(MICROS_PER_HOUR)
    return (
        seen.withColumn("watermark", watermark)
        .where(F.col("watermark").isNotNull() & (hour_end_micros <= F.unix_micros("watermark")))
        .select("seq", "event_time", "domain", "user_is_bot", "watermark")
    )


def late_hour_counts(late: DataFrame) -> DataFrame:
    """Per hour and domain, how many late events a watermarked rollup missed.

    ``late`` is the output of ``late_events``; these hours are the ones a
    reconciliation must recompute.
    """
    return (
        late.groupBy(hour_floor("event_time").alias("time_start"), "domain")
        .agg(F.count(F.lit(1)).alias("late_count"), F.count_if(F.col("user_is_bot")).alias("late_bot_count"))
        .select(
            "time_start",
            F.timestamp_micros(F.unix_micros("time_start") + F.lit(MICROS_PER_HOUR)).alias("time_end"),
            "domain",
            "late_count",
            "late_bot_count",
        )
    )


def delay_counts(records: DataFrame) -> DataFrame:
    """``domain, delay, records``: how many records came ``delay`` microseconds after their event's time."""
    delay = F.unix_micros("message_time") - F.unix_micros("event_time")
    delays = one_per_seq(records.select("seq", "domain", delay.alias("delay")))
    return delays.groupBy("domain", "delay").agg(F.count(F.lit(1)).alias("records"))


def delay_quantiles(counts: DataFrame) -> DataFrame:
    """``domain, event_count, median_seconds, p99_seconds, max_seconds`` from ``delay_counts``.

    Exact: first the second is found in which a quantile lies, then the delay
    within it. So no task sorts all delays of a busy domain: it gets a row per
    second, or at most a million delays within one.
    """
    second = F.floor(F.col("delay") / F.lit(1_000_000))
    seconds = counts.groupBy("domain", second.alias("second")).agg(
        F.sum("records").alias("records"), F.max("delay").alias("longest")
    )
    whole, upto = Window.partitionBy("domain"), Window.partitionBy("domain").orderBy("second")
    ranks = F.array(*[
        # The smallest delay that at least so many percent do not exceed has this rank.
        F.struct(F.lit(percent).alias("percent"), F.expr(f"(event_count * {percent} + 99) div 100").alias("rank"))
        for percent in (50, 99)
    ])
    holding = (
        seconds.withColumn("event_count", F.sum("records").over(whole))
        .withColumn("max_delay", F.max("longest").over(whole))
        .withColumn("before", F.sum("records").over(upto) - F.col("records"))
        .withColumn("quantile", F.explode(ranks))
        .where((F.col("quantile.rank") > F.col("before")) & (F.col("quantile.rank") <= F.col("before") + F.col("records")))
        .select("domain", "second", "event_count", "max_delay", "quantile.percent", (F.col("quantile.rank") - F.col("before")).alias("rank"))
    )
    inside = Window.partitionBy("domain", "percent").orderBy("delay")
    reached = (
        counts.withColumn("second", second)
        .join(holding, ["domain", "second"])
        .withColumn("upto", F.sum("records").over(inside))
        .where(F.col("upto") >= F.col("rank"))
    )

    def seconds_at(percent: int) -> Column:
        return F.min(F.when(F.col("percent") == percent, F.col("delay"))) / F.lit(1e6)

    return reached.groupBy("domain", "event_count", "max_delay").agg(
        seconds_at(50).alias("median_seconds"), seconds_at(99).alias("p99_seconds")
    ).select("domain", "event_count", "median_seconds", "p99_seconds", (F.col("max_delay") / F.lit(1e6)).alias("max_seconds"))
