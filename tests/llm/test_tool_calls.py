"""Tool calls with odd arguments and repeated rows, and random ones against a direct search. All chat
turns here are made up for the test."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from medianfold.llm.tool_calls import canonical, link_tool_calls, parse_arguments

SCHEMA = ("conv_id long, turn long, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, "
          "call_id string")


@pytest.fixture(scope="module")
def tools(spark):
    return spark.createDataFrame([("any", "{}")], "name string, schema string")


def _deep(levels: int) -> str:
    return "[" * levels + "]" * levels


@pytest.mark.parametrize(("text", "problem"), [
    ('{"a":1}', None), (None, "not JSON"), ("", "not JSON"), ("{", "not JSON"), ('{"a":NaN}', "not JSON"),
    ("[-Infinity]", "not JSON"), ("[1e999]", "number too large"), ("9" * 5000, "number too large"), (_deep(100), None),
    (_deep(101), "nested too deeply"), (_deep(200_000), "nested too deeply"), (r'{"a":"\ud800"}', "half a character"),
    (r'{"\udc00":1}', "half a character"), (r'["😀"]', None),
])
def test_odd_arguments(text, problem):
    value, found = parse_arguments(text)
    assert found == problem
    line = canonical(value)
    assert json.loads(line.encode().decode()) == value
    if problem in (None, "half a character"):
        assert value == json.loads(text)


def test_odd_arguments_in_a_table(spark, tools):
    texts = [r'{"a":"\ud800"}', "[1e999]", _deep(5000), "{}"]
    rows = [(1, 0, "assistant", None, [(f"c{i}", "any", t) for i, t in enumerate(texts)], None)]
    rows += [(1, 1, "tool", "done", None, f"c{i}") for i in range(len(texts))]
    out = link_tool_calls(spark.createDataFrame(rows, SCHEMA), tools).where("part = 1").collect()
    assert {r.call_id: r.problem for r in out} == {
        "c0": "half a character", "c1": "number too large", "c2": "nested too deeply", "c3": None}


def test_repeated_rows(spark, tools):
    """Of equal rows exactly one is the call, or its answer."""
    rows = [(1, 0, "assistant", "", [("p", "any", "{}")], None)] * 3 + [(1, 1, "tool", "done", None, "p")] * 4
    out = link_tool_calls(spark.createDataFrame(rows, SCHEMA).repartition(3), tools).collect()
    assert sorted(str(r.problem) for r in out if r.part == 1) == ["None"] + ["id used before"] * 2
    assert sorted(str(r.problem) for r in out if r.part == 2) == ["None"] + ["answered before"] * 3


def _expected(needs: dict[int, set[int]]) -> dict[int, tuple[int, str | None]]:
    """Rank and problem of calls made in turns of their own number, by search from every call."""
    def reach(start: int) -> set[int]:
        found, todo = set(), [start]
        while todo:
            for need in needs[todo.pop()] - found:
                found.add(need)
                todo.append(need)
        return found

    below = {call: reach(call) for call in needs}
    ringed = {call for call in needs if call in below[call]}
    out = {}
    for call in needs:
        waits = bool(ringed & (below[call] | {call}))
        in_circle = waits and (call in ringed or any(call in below[other] for other in ringed))
        out[call] = (call if waits else max(below[call] | {call}),
                     "needs itself" if in_circle else "waits for a circle" if waits else None)
    return out


def test_random_calls_match_a_search(spark, tools):
    rng = random.Random(8)
    rows, expected = [], {}
    for conv in range(60):
        calls = range(rng.randrange(1, 9))
        needs = {call: {c for c in calls if rng.random() < 0.17} for call in calls}
        for call, wanted in needs.items():
            arguments = json.dumps([{"$call": f"c{c}"} for c in sorted(wanted)])
            rows.append((conv, call, "assistant", "", [(f"c{call}", "any", arguments)], None))
            rows.append((conv, 100 + call, "tool", "done", None, f"c{call}"))
        expected |= {(conv, f"c{call}"): want for call, want in _expected(needs).items()}
    assert {problem for _, problem in expected.values()} == {None, "needs itself", "waits for a circle"}
    out = link_tool_calls(spark.createDataFrame(rows, SCHEMA).repartition(5), tools)
    calls = out.where(F.col("part") == 1).collect()
    assert len(calls) == len(expected)
    assert {(r.conv_id, r.call_id): (r["rank"], r.problem) for r in calls} == expected

    # An answered call comes before every call that needs it.
    order = {(r.conv_id, r.call_id, r.part): i for i, r in enumerate(out.orderBy("conv_id", "rank", "place", "part").collect())}
    for conv, _, _, _, made, _ in rows:
        for call, _, arguments in made or ():
            if expected[conv, call][1] is None:
                assert all(order[conv, need["$call"], 2] < order[conv, call, 1] for need in json.loads(arguments))
