"""Embeddings against all pairs, components against a search, and tool calls by hand."""

from __future__ import annotations

import json
import random

import numpy as np

from medianfold.llm import embedding_dups
from medianfold.llm.components import connected_components
from medianfold.llm.embedding_dups import near_duplicate_vectors
from medianfold.llm.text import materialised
from medianfold.llm.tool_calls import link_tool_calls, schema_errors


def _groups(nodes, links):
    root = {i: i for i in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(50)] + [(i, i + 1) for i in range(100, 160)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {i for a, b in links if a != b for i in (a, b)}
    assert got == _groups(nodes, [(a, b) for a, b in links if a != b])


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 24))
    near = np.repeat(base[:6], 12, axis=0) + rng.normal(size=(72, 24)) * 0.33
    rows = [x.tolist() for x in np.concatenate([base, near, base[:5], base[:3] * 1e200])]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [1.0, None] * 12, [1.0]]
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, id string")
    unit = np.array([np.array(v) / np.abs(v).max() for v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    root = _groups(range(len(rows) + len(odd)), list(zip(*map(np.ndarray.tolist, np.nonzero(close)))))
    for row in near_duplicate_vectors(frame).collect():
        links = int(close[row.vec_id].sum()) if row.vec_id < len(rows) else 0
        assert (row.n_links, row.component_id, row.kept) == (links, root[row.vec_id], root[row.vec_id] == row.vec_id)
    assert near_duplicate_vectors(frame.where("false")).count() == 0


def test_many_tiles_are_compared_where_they_are_stored(spark, monkeypatch):
    monkeypatch.setattr(embedding_dups, "TILE", 8)
    monkeypatch.setattr(embedding_dups, "BLOCK", 2)
    plans = []

    def compared(df):
        if df.columns == ["id", "links", "root"]:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialised(df)

    monkeypatch.setattr(embedding_dups, "materialised", compared)
    test_near_duplicate_vectors(spark)
    assert plans and not any("Exchange" in plan for plan in plans)


def test_each_dimension_is_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.1, 0.0]), (5, [0.0, 1.0, 0.0]),
            (6, [3.0, 0.1, 0.1]), (7, [1.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (0, 5), 6: (2, 3), 7: (0, 7)}


# Made-up chat turns.
def test_tool_calls(spark):
    add = {"type": "object", "properties": {"a": {"type": "integer"}}, "required": ["a"], "additionalProperties": False}
    call = lambda i, args, name="add": (i, name, args)
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "tool", "early", None, "p"),
        (1, 2, "assistant", None, [call("q", '{"a":{"$call":"r"}}'), call("p", '{ "a" : 1 }'), call("r", '{"a":2}')], None),
        (1, 3, "tool", "2", None, "r"), (1, 4, "tool", "q done", None, "q"), (1, 5, "tool", "?", None, "none"),
        (2, 0, "assistant", "", [call("p", "{"), call("s", '{"a":"x"}'), call("u", "{}", "other"), call(None, '{"a":1}'),
                                 call("v", '{"a":{"$call":"v"}}')], None),
    ]
    schema = "conv_id long, turn long, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, call_id string"
    tools = spark.createDataFrame([("add", json.dumps(add))], "name string, schema string")
    out = link_tool_calls(spark.createDataFrame(rows, schema), tools).orderBy("conv_id", "rank", "place", "part").collect()
    first = [(json.loads(r.line)["role"], r.call_id, r.problem) for r in out if r.conv_id == 1]
    assert first == [("user", None, None), ("assistant", None, None), ("call", "p", None), ("tool", "p", None),
                     ("call", "r", None), ("tool", "r", None), ("call", "q", None), ("tool", "q", None),
                     ("tool", "none", "no call")]
    assert next(r.line for r in out if r.call_id == "p" and r.part == 1) == '{"arguments":{"a":1},"id":"p","name":"add","role":"call"}'
    problems = {r.call_id: r.problem for r in out if r.conv_id == 2 and r.part == 1}
    assert problems == {"p": "not JSON", "s": "$.a: not integer", "u": "unknown tool", None: "no id", "v": "needs itself"}
    assert link_tool_calls(spark.createDataFrame([], schema), tools).count() == 0


def test_schema_errors():
    assert list(schema_errors({"a": True}, {"properties": {"a": {"type": "integer"}}})) == ["$.a: not integer"]
    assert list(schema_errors([1, 9], {"items": {"maximum": 5}})) == ["$[1]: out of range"]
