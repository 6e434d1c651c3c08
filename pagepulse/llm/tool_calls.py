"""Linking tool calls with their results in chat transcripts.

Calls and results are joined by conversation and call identifier. The arguments
of each call are checked against the tool's schema, and calls are ordered so
that each comes after those whose results its arguments refer to, by
``{"$result": "<call id>"}``. Every call is written as one line of canonical
JSON: sorted keys, no spaces, numbers in their shortest form.

Nothing is dropped: calls without a result, results without a call, repeated
identifiers, bad arguments and circular references are named in ``errors``. A
null identifier links with nothing. Of several results with one identifier the
earliest counts; each other one gets a row of its own as a repeated result.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal
from graphlib import CycleError, TopologicalSorter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.storage import cut_lineage

REFERENCE = "$result"
# References between the calls of a conversation up to which one task orders them (some 200 bytes each).
MOST_LINKS = 200_000
_TYPES = {
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "integer": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool) and v == int(v),
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "array": lambda v: isinstance(v, list),
    "object": lambda v: isinstance(v, dict),
    "null": lambda v: v is None,
}


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def parse(text: str):
    """The value of a JSON ``text``; numbers that JSON cannot hold are refused."""
    value = json.loads(text, parse_constant=_refuse)
    canonical(value)
    return value


def canonical(value) -> str:
    """``value`` as JSON that is equal for equal values."""
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be", "surrogatepass"))
        return "{" + ",".join(f"{canonical(key)}:{canonical(value[key])}" for key in keys) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return _number(value) if isinstance(value, float) else json.dumps(value, ensure_ascii=False)


def _number(value: float) -> str:
    """The fewest digits that give ``value`` again, with an exponent only for very large and very small numbers."""
    if value != value or value in (float("inf"), float("-inf")):
        raise ValueError(f"{value} is not JSON")
    if value == 0:
        return "0"
    digits = Decimal(repr(value)).normalize()
    if 1e-6 <= abs(value) < 1e21:
        return f"{digits:f}"
    figures, _, exponent = f"{digits:e}".partition("e")
    return f"{figures}e{int(exponent):+d}"


def _size_rules(unit: str) -> dict:
    return {f"min{unit}": lambda v, n: len(v) >= n, f"max{unit}": lambda v, n: len(v) <= n}


# Schema keywords that compare a value of some type with a given one.
_RULES = {
    (int, float): {
        "minimum": lambda v, n: v >= n,
        "maximum": lambda v, n: v <= n,
        "exclusiveMinimum": lambda v, n: v > n,
        "exclusiveMaximum": lambda v, n: v < n,
        "multipleOf": lambda v, n: Decimal(repr(v)) % Decimal(repr(n)) == 0,
    },
    str: {**_size_rules("Length"), "pattern": lambda v, p: re.search(p, v) is not None},
    list: {**_size_rules("Items"), "uniqueItems": lambda v, on: not on or len({canonical(x) for x in v}) == len(v)},
    dict: _size_rules("Properties"),
}
_COMPARED = {keyword for rules in _RULES.values() for keyword in rules}
_STRUCTURE = {"type", "enum", "const", "properties", "required", "additionalProperties", "items", "anyOf", "oneOf", "allOf", "not"}
_REMARKS = {"title", "description", "default", "examples", "format", "deprecated", "$schema", "$id", "$comment"}


def violations(value, schema: dict, place: str = "arguments") -> list[str]:
    """How ``value`` departs from ``schema``. Keywords that are not checked are named, too."""
    if isinstance(value, dict) and set(value) == {REFERENCE}:
        return []  # another call's result, known only when it runs
    if isinstance(schema, bool):
        return [] if schema else [f"{place}: not expected"]
    types = schema.get("type", [])
    types = [types] if isinstance(types, str) else types
    if types and not any(_TYPES[name](value) for name in types):
        return [f"{place}: not of type {' or '.join(types)}"]
    found = [f"{place}: schema keyword {name} is not checked" for name in sorted(set(schema) - _STRUCTURE - _COMPARED - _REMARKS)]
    allowed = schema.get("enum", []) + ([schema["const"]] if "const" in schema else [])
    if allowed and canonical(value) not in map(canonical, allowed):
        found.append(f"{place}: not an allowed value")
    for kind, rules in _RULES.items():
        if isinstance(value, kind) and not isinstance(value, bool):
            found += [f"{place}: breaks {name} {schema[name]}" for name, holds in rules.items() if name in schema and not holds(value, schema[name])]
    found += [e for inner in schema.get("allOf", []) for e in violations(value, inner, place)]
    for name, fits in ("anyOf", lambda n: n > 0), ("oneOf", lambda n: n == 1):
        if name in schema and not fits(sum(not violations(value, inner, place) for inner in schema[name])):
            found.append(f"{place}: breaks {name}")
    if "not" in schema and not violations(value, schema["not"], place):
        found.append(f"{place}: breaks not")
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        found += [f"{place}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, inner in value.items():
            if name in properties:
                found += violations(inner, properties[name], f"{place}.{name}")
            else:
                found += violations(inner, schema.get("additionalProperties", True), f"{place}.{name}")
    if isinstance(value, list) and "items" in schema:
        found += [e for k, inner in enumerate(value) for e in violations(inner, schema["items"], f"{place}[{k}]")]
    return found


def references(value) -> set[str]:
    """The calls whose results ``value`` refers to."""
    if isinstance(value, dict):
        if set(value) == {REFERENCE} and isinstance(value[REFERENCE], str):
            return {value[REFERENCE]}
        value = list(value.values())
    return set().union(*map(references, value)) if isinstance(value, list) else set()


def _check_arguments(name: str | None, arguments: str | None, schemas: dict[str, dict]) -> tuple:
    try:
        value = parse(arguments or "")
    except (ValueError, RecursionError):
        return None, ["arguments: not JSON"], []
    errors = violations(value, schemas[name]) if name in schemas else ["name: unknown tool"]
    return canonical(value), errors, sorted(references(value))


def _order(calls: list[str], needs: list[str]) -> list[dict]:
    """The steps of one conversation's calls; none for those in or behind a circle of references."""
    sorter = TopologicalSorter()
    for call, need in zip(calls, needs):
        sorter.add(call, need)
    try:
        sorter.prepare()
    except CycleError:
        pass  # the calls outside the circle can still be ordered
    found, step = [], 0
    while ready := sorter.get_ready():
        found += [{"id": call, "step": step} for call in ready]
        sorter.done(*ready)
        step += 1
    return found


def _steps_by_round(waiting: DataFrame, done: DataFrame) -> DataFrame:
    """The steps of the calls in ``waiting``, a round of jobs for each link of the longest chain."""
    steps, step = done.limit(0), 0
    while not waiting.isEmpty():
        step += 1
        still = cut_lineage(waiting.join(done.select("conv", F.col("id").alias("need")), ["conv", "need"], "left_anti"))
        ready = waiting.select("conv", "id").distinct().join(still, ["conv", "id"], "left_anti")
        done = cut_lineage(ready.withColumn("step", F.lit(step)))
        if done.isEmpty():
            break
        steps, waiting = steps.unionByName(done), still.join(done, ["conv", "id"], "left_anti")
    return steps


def _steps(calls: DataFrame, most_links: int) -> DataFrame:
    """``conv, id, step``: 0 for calls that refer to none, else one more than the latest they refer to.

    Conversations of up to ``most_links`` references are each ordered in one task,
    larger ones by joins. Calls in or behind a circle of references get no row.
    """

    @F.pandas_udf("array<struct<id:string,step:int>>")
    def ordered_calls(ids: pd.Series, needs: pd.Series) -> pd.Series:
        return pd.Series([_order(*links) for links in zip(ids, needs)], dtype=object)

    known = calls.select("conv", "id").where(F.col("id").isNotNull()).distinct()
    wanted = calls.where(F.col("id").isNotNull()).select("conv", "id", F.explode("needs").alias("need")).distinct()
    links = cut_lineage(wanted.join(known.withColumnRenamed("id", "need"), ["conv", "need"], "left_semi"))
    first = known.join(links, ["conv", "id"], "left_anti").withColumn("step", F.lit(0))
    large = cut_lineage(links.groupBy("conv").count().where(F.col("count") > most_links).select("conv"))
    # One array of references a conversation, as a group for each costs more than ordering it.
    listed = links.join(large, "conv", "left_anti").groupBy("conv").agg(
        F.collect_list("id").alias("ids"), F.collect_list("need").alias("needs")
    )
    ordered = listed.select("conv", F.inline(ordered_calls("ids", "needs"))).where("step > 0")
    return first.unionByName(ordered).unionByName(_steps_by_round(links.join(large, "conv", "left_semi"), first))


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict], most_links: int = MOST_LINKS) -> DataFrame:
    """One row per tool call, per result without a call and per repeated result.

    ``messages`` has ``conv_id, turn, role, text``, the calls of a message as
    ``tool_calls`` (array of ``id, name, arguments``), and for results
    ``tool_call_id``. ``schemas`` maps tool names to their argument schemas.
    Sorting by ``step, turn, position`` gives an order in which the calls of a
    conversation can run.
    """

    @F.pandas_udf("struct<arguments:string,errors:array<string>,needs:array<string>>")
    def checked(names: pd.Series, arguments: pd.Series) -> pd.DataFrame:
        rows = [_check_arguments(*call, schemas) for call in zip(names, arguments)]
        return pd.DataFrame(rows, columns=["arguments", "errors", "needs"])

    calls = messages.select(
        F.col("conv_id").alias("conv"), "turn", F.posexplode("tool_calls").alias("position", "call")
    ).select("conv", "turn", "position", "call.id", "call.name", checked("call.name", "call.arguments").alias("checked"))
    calls = cut_lineage(calls.select("conv", "turn", "position", "id", "name", "checked.*"))
    answers = cut_lineage(messages.where(F.col("role") == "tool").select(
        F.col("conv_id").alias("conv"), F.col("tool_call_id").alias("id"), "turn", "text",
        F.monotonically_increasing_id().alias("row"),
    ))
    result = F.struct(F.col("turn").isNull().alias("unplaced"), "turn", "text", "row")
    named = answers.where(F.col("id").isNotNull())
    results = named.groupBy("conv", "id").agg(F.min(result).alias("result"))
    unnamed = answers.where(F.col("id").isNull()).select("conv", "id", result.alias("result"))
    # Joined by row, so that many results with one identifier do not gather in one task.
    repeated = named.join(results.select("result.row"), "row", "left_anti")
    uses = calls.groupBy("conv", "id").agg(F.count("*").alias("uses"))

    same = lambda other: F.col("c.conv").eqNullSafe(F.col(f"{other}.conv")) & (F.col("c.id") == F.col(f"{other}.id"))
    joined = (
        calls.alias("c")
        .join(uses.alias("u"), same("u"), "left")
        .join(_steps(calls, most_links).alias("s"), same("s"), "left")
        .join(results.unionByName(unnamed).alias("r"), same("r"), "full")
    )
    is_call = F.col("c.position").isNotNull()
    problems = F.array_compact(F.array(
        F.when(~is_call, F.lit("result without a call")),
        F.when(is_call & F.col("r.result").isNull(), F.lit("no result")),
        F.when(F.col("r.result.turn") < F.col("c.turn"), F.lit("result before its call")),
        F.when(F.col("u.uses") > 1, F.lit("repeated id")),
        F.when(F.col("c.id").isNotNull() & F.col("s.step").isNull(), F.lit("circular reference")),
    ))
    linked = joined.select(
        F.coalesce("c.conv", "r.conv").alias("conv_id"),
        F.coalesce("c.id", "r.id").alias("call_id"),
        F.col("s.step").alias("step"),
        F.coalesce("c.turn", "r.result.turn").alias("turn"),
        F.col("c.position").alias("position"),
        F.col("c.name").alias("name"),
        F.col("c.arguments").alias("arguments"),
        F.col("r.result.text").alias("result"),
        F.concat(F.coalesce("c.errors", F.array().cast("array<string>")), problems).alias("errors"),
    )
    linked = linked.unionByName(
        repeated.select(
            F.col("conv").alias("conv_id"), F.col("id").alias("call_id"), "turn", F.col("text").alias("result"),
            F.array(F.lit("repeated result")).alias("errors"),
        ),
        allowMissingColumns=True,
    )

    @F.pandas_udf("string")
    def line(ids: pd.Series, names: pd.Series, arguments: pd.Series, results: pd.Series) -> pd.Series:
        text = lambda value: value if isinstance(value, str) else None
        return pd.Series([
            canonical({"id": text(i), "name": text(n), "result": text(r), "arguments": json.loads(text(a) or "null")})
            for i, n, a, r in zip(ids, names, arguments, results)
        ], dtype=object)

    return linked.withColumn("json", line("call_id", "name", "arguments", "result"))
