"""Chat records with tool calls: calls linked to their results, put in order, checked and serialised.

Input is one row per message: conversation, turn, role, text, the `calls` that the message makes (each
with `id`, `name` and `arguments` as JSON text) and, for a tool's answer, the `call_id` that it answers.

* Calls and answers are joined by conversation and call id. Of calls that share an id the first is
  linked, and of several answers to a call the first.
* An answer belongs right after its call, wherever it was delivered. A call whose arguments name
  another call (`{"$call": id}`) belongs after that call's answer. Messages are therefore ranked: a call
  comes no earlier than what it needs; calls that need each other in a circle keep their turns, and so do
  those that wait for such a circle. Calls between two circles count as part of them.
* Arguments are checked against the tool's JSON schema. Half characters, numbers that no double holds and
  values nested deeper than `DEEPEST` are problems too; the latter two stay in the record as text.
* Each message becomes one line of canonical JSON: keys sorted, no spaces, numbers as Python writes them.

Results stay rows per message, so a conversation of any length is never gathered. Sorting by
(`conv_id`, `rank`, `place`, `part`) gives the conversation. Null texts become empty ones; null or
broken arguments are reported, never dropped. Of repeated rows one is linked and the others are reported as
repeats. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from medianfold.llm.text import materialised

TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "number": (int, float),
         "integer": int}
NEEDS = r'"\$call"\s*:\s*"([^"]+)"'
#: Levels of lists and objects that arguments may have.
DEEPEST = 100
HALF = re.compile("[\ud800-\udfff]")


def schema_errors(value, schema: dict, at: str = "$") -> Iterator[str]:
    """What in `value` breaks the schema. Knows type, enum, const, required, properties,
    additionalProperties, items, and the limits on numbers, lengths and patterns. A reference to another
    call's result fits any type."""
    if isinstance(value, dict) and set(value) == {"$call"}:
        return
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        yield f"{at}: not {' or '.join(kinds)}"
        return
    if "enum" in schema and value not in schema["enum"] or "const" in schema and value != schema["const"]:
        yield f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{at}.{name}: missing" for name in schema.get("required", ()) if name not in value)
        for name, item in value.items():
            rule = known.get(name, schema.get("additionalProperties", True))
            if rule is False:
                yield f"{at}.{name}: unknown"
            elif isinstance(rule, dict):
                yield from schema_errors(item, rule, f"{at}.{name}")
    elif isinstance(value, list) and isinstance(schema.get("items"), dict):
        for i, item in enumerate(value):
            yield from schema_errors(item, schema["items"], f"{at}[{i}]")
    elif isinstance(value, str):
        if not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
            yield f"{at}: wrong length"
        if "pattern" in schema and not re.search(schema["pattern"], value):
            yield f"{at}: doesn't match"
    elif _is(value, "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        yield f"{at}: out of range"


def _is(value, kind: str) -> bool:
    if kind in ("number", "integer") and isinstance(value, bool):
        return False
    return isinstance(value, TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def canonical(value) -> str:
    """Half characters, which no UTF-8 text can hold, stay escaped."""
    line = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return HALF.sub(lambda half: f"\\u{ord(half[0]):04x}", line)


class _NoNumber(Exception):
    """A number that can't be stored."""


def _number(kind):
    def read(digits: str):
        try:
            value = kind(digits)
        except ValueError:  # Python reads no integers of many thousand digits
            raise _NoNumber from None
        if value in (math.inf, -math.inf):
            raise _NoNumber
        return value
    return read


def _no_constant(name: str):
    raise ValueError(name)  # NaN and Infinity are no JSON


def _depth(value) -> int:
    """Levels of lists and objects, `DEEPEST` + 1 for more."""
    depth, level = 0, [value]
    while depth <= DEEPEST and (level := [v for v in level if isinstance(v, (dict, list))]):
        depth += 1
        level = [item for v in level for item in (v.values() if isinstance(v, dict) else v)]
    return depth


def parse_arguments(text: str | None):
    """The JSON value of a text and what is wrong with it; the text itself where it has no usable value."""
    try:
        value = json.loads(text or "", parse_float=_number(float), parse_int=_number(int), parse_constant=_no_constant)
    except ValueError:
        return text, "not JSON"
    except _NoNumber:
        return text, "number too large"
    except RecursionError:
        return text, "nested too deeply"
    if _depth(value) > DEEPEST:
        return text, "nested too deeply"
    return value, "half a character" if HALF.search(json.dumps(value, ensure_ascii=False)) else None


@F.pandas_udf(StructType([StructField("json", StringType()), StructField("problem", StringType())]))
def _call_line(call_id: pd.Series, name: pd.Series, arguments: pd.Series, schema: pd.Series) -> pd.DataFrame:
    """A call as canonical JSON and the first thing wrong with it."""
    schemas = {s: json.loads(s) for s in schema.dropna().unique()}
    out = []
    for i, n, text, s in zip(call_id, name, arguments, schema):
        value, problem = parse_arguments(text)
        if s is None:
            problem = "unknown tool"
        elif problem is None:
            problem = next(schema_errors(value, schemas[s]), None)
        out.append((canonical({"arguments": value, "id": i, "name": n, "role": "call"}), problem))
    return pd.DataFrame(out, columns=["json", "problem"])


@F.pandas_udf(StringType())
def _message_line(role: pd.Series, text: pd.Series, call_id: pd.Series) -> pd.Series:
    return pd.Series([canonical({"role": r, "text": t} | ({"call_id": c} if c is not None else {}))
                      for r, t, c in zip(role, text, call_id)], dtype=object)


def _rank_calls(calls: DataFrame) -> DataFrame:
    """Add `rank`: the call's own turn, or that of the latest call it needs, directly or not, if later.
    And `depth`, the number of calls it waits for in a row, which orders calls of one rank.

    Calls are settled in waves, each call once everything it needs is. A wave costs one join over the
    calls that need others; when a wave settles none, what is left waits for a circle, and is `circular` if
    it also belongs to one."""
    needs = materialised(calls.select("conv_id", "id", F.explode(F.array_distinct(
        F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(NEEDS), 1))).alias("need"))
        .join(calls.select("conv_id", F.col("id").alias("need")), ["conv_id", "need"], "left_semi"))
    waiting = needs.select("conv_id", "id").distinct()
    settled = materialised(calls.join(waiting, ["conv_id", "id"], "left_anti").select(
        "conv_id", "id", F.col("turn").alias("rank"), F.lit(0).alias("depth")))
    while True:
        ready = needs.join(settled.withColumnRenamed("id", "need"), ["conv_id", "need"], "left").groupBy("conv_id", "id").agg(
            F.max("rank").alias("latest"), F.max("depth").alias("below"), F.bool_and(F.col("rank").isNotNull()).alias("ready"))
        wave = materialised(ready.where("ready").join(settled, ["conv_id", "id"], "left_anti").join(
            calls.select("conv_id", "id", "turn"), ["conv_id", "id"]).select(
            "conv_id", "id", F.greatest("turn", "latest").alias("rank"), (F.col("below") + 1).alias("depth")))
        if wave.isEmpty():
            break
        settled = materialised(settled.unionByName(wave))
    circular = _in_circles(needs.join(settled, ["conv_id", "id"], "left_anti")).withColumn("circular", F.lit(True))
    return (calls.join(settled, ["conv_id", "id"], "left").join(circular, ["conv_id", "id"], "left")
            .withColumn("waits", F.col("rank").isNull()).withColumn("circular", F.coalesce("circular", F.lit(False)))
            .withColumn("rank", F.coalesce("rank", "turn")).withColumn("depth", F.coalesce("depth", F.lit(0))))


def _in_circles(needs: DataFrame) -> DataFrame:
    """The calls (`conv_id`, `id`) that a circle needs, of those that wait for one: waves take away the calls that no
    other one needs."""
    left = materialised(needs)
    while True:
        needed = left.select("conv_id", F.col("need").alias("id")).distinct()
        if left.join(needed, ["conv_id", "id"], "left_anti").isEmpty():
            return left.select("conv_id", "id").distinct()
        left = materialised(left.join(needed, ["conv_id", "id"], "left_semi"))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message and per call: `conv_id`, `rank`, `place`, `part`, `turn`, `call_id`, `line`, and
    `problem`, null where there is none. `tools` has a `name` and a JSON `schema` per tool."""
    told = messages.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), "calls", "call_id")
    # Written first: `row` tells repeated rows apart, and must stay the same for every use.
    made = materialised(told.select("conv_id", "turn", F.posexplode("calls").alias("nth", "call")).select(
        "conv_id", "turn", "nth", "call.*", F.monotonically_increasing_id().alias("row")))
    first = made.where(F.col("id").isNotNull()).groupBy("conv_id", "id").agg(
        F.min(F.struct("turn", "nth", "name", "arguments", "row")).alias("c")).select("conv_id", "id", "c.*")
    ranked = materialised(_rank_calls(materialised(first)))
    answers = materialised(told.where(F.col("call_id").isNotNull()).drop("calls").withColumn(
        "reply", F.monotonically_increasing_id()))
    answered = answers.groupBy("conv_id", F.col("call_id").alias("id")).agg(
        F.min(F.struct("turn", "role", "text", "reply"))["reply"].alias("answer"))
    known = ranked.join(answered, ["conv_id", "id"], "left").select(
        "conv_id", "id", "nth", "rank", "depth", "waits", "circular", "answer", F.col("turn").alias("of_turn"),
        F.col("row").alias("of_row"))
    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))

    linked = (made.withColumnRenamed("nth", "n").join(known, ["conv_id", "id"], "left").join(schemas, "name", "left"))
    is_first = F.col("of_row") == F.col("row")
    checked = linked.withColumn("checked", _call_line("id", "name", "arguments", "schema"))
    call_problem = (F.when(F.col("id").isNull(), "no id").when(~is_first, "id used before")
                    .when(F.col("circular"), "needs itself").when(F.col("waits"), "waits for a circle")
                    .when(F.col("answer").isNull(), "no answer"))
    calls = checked.select(
        "conv_id", F.when(is_first, F.col("rank")).otherwise(F.col("turn")).alias("rank"),
        _place(F.when(is_first, F.col("depth")).otherwise(0), F.col("turn"), F.col("n")), F.lit(1).alias("part"), "turn",
        F.col("id").alias("call_id"), F.col("checked.json").alias("line"),
        F.coalesce(F.col("checked.problem"), call_problem).alias("problem"))

    replies = answers.join(known.withColumnRenamed("id", "call_id"), ["conv_id", "call_id"], "left")
    reply_problem = F.when(F.col("of_turn").isNull(), "no call").when(F.col("answer") != F.col("reply"), "answered before")
    replies = replies.select(
        "conv_id", F.coalesce("rank", "turn").alias("rank"),
        _place(F.coalesce("depth", F.lit(0)), F.coalesce("of_turn", "turn"), F.coalesce("nth", F.lit(0))),
        F.lit(2).alias("part"), "turn", "call_id", _message_line("role", "text", "call_id").alias("line"),
        reply_problem.alias("problem"))

    plain = told.where(F.col("call_id").isNull()).select(
        "conv_id", F.col("turn").alias("rank"), _place(F.lit(0), F.lit(-1), F.lit(0)), F.lit(0).alias("part"), "turn",
        "call_id", _message_line("role", "text", "call_id").alias("line"), F.lit(None).cast("string").alias("problem"))
    return plain.unionByName(calls).unionByName(replies)


def _place(depth: Column, turn: Column, nth: Column) -> Column:
    """Order inside a rank: what waits for less first, then by delivery."""
    return F.struct(depth.cast("int").alias("depth"), turn.cast("bigint").alias("turn"), nth.cast("int").alias("nth")).alias("place")
