"""The order of tool calls that refer to each other's results. All transcripts are made up."""

import json
import random

import pytest

from pagepulse.llm import tool_calls

MESSAGE = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
)


def transcript(conversation, needs):
    """One message for each call in ``needs``, which maps calls to those they refer to."""
    arguments = lambda names: json.dumps([{"$result": name} for name in names])
    return [(conversation, k, "assistant", None, [(c, "f", arguments(n))], None) for k, (c, n) in enumerate(needs.items())]


def plain_steps(needs):
    steps = {}
    for _ in needs:
        for call, wanted in needs.items():
            wanted = [n for n in wanted if n in needs]
            if all(n in steps for n in wanted):
                steps[call] = 1 + max((steps[n] for n in wanted), default=-1)
    return steps


@pytest.mark.parametrize("most_links", [tool_calls.MOST_LINKS, 3])
def test_calls_follow_those_they_refer_to(spark, most_links):
    chance = random.Random(1)
    names = [f"c{k}" for k in range(8)]
    graphs = [{n: chance.sample(names[:k] + ["gone"], min(k, chance.randrange(3))) for k, n in enumerate(names)} for _ in range(4)]
    graphs += [{"a": ["b"], "b": ["a"], "c": ["a"], "d": [], "e": ["d"], "f": ["f", "d"]}, {"a": ["gone"]}]
    rows = [row for k, needs in enumerate(graphs) for row in transcript(k, needs)]
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, MESSAGE), {"f": {}}, most_links).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.step == plain_steps(graphs[row.conv_id]).get(row.call_id)
        assert ("circular reference" in row.errors) == (row.step is None)


def test_long_chain_of_calls(spark):
    needs = {f"c{k}": [f"c{k - 1}"] if k else [] for k in range(1000)}
    found = tool_calls.link_tool_calls(spark.createDataFrame(transcript(1, needs), MESSAGE), {"f": {}}).collect()
    assert sorted(r.step for r in found) == list(range(1000))
