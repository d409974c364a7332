"""Link tool calls with their results and write them as canonical JSON messages.

Calls and results are joined by conversation and call id, as conversations use the same ids.  A
call may wait for the result of one earlier call of its conversation; its level, the number of
calls it waits for directly or indirectly, orders calls and results so that nothing comes before
what it needs.  Arguments are checked against the tool's schema.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchscope.llm.tables import saved

TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None),
         "integer": int, "number": (int, float)}


def canonical(value) -> str:
    """JSON with sorted keys, no spaces and whole numbers without a fraction."""
    def plain(x):
        if isinstance(x, float) and x.is_integer() and abs(x) < 2 ** 53:
            return int(x)
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        return [plain(v) for v in x] if isinstance(x, list) else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False,
                      allow_nan=False)


def fault(value, schema: Mapping, at: str = "arguments") -> str | None:
    """The first place where a value departs from a schema (type, enum, required, properties,
    additionalProperties, items), or null."""
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind])
                 or isinstance(value, bool) and kind in ("integer", "number")):
        return f"{at}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name}: not expected"
            if found := fault(value[name], known.get(name, {}), f"{at}.{name}"):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((f for i, v in enumerate(value) if (f := fault(v, schema["items"],
                                                                   f"{at}[{i}]"))), None)
    return None


def call_key(call_id: str) -> Column:
    """Conversation and call id as one value, null without an id.  Unlike two columns, it also
    joins rows without a conversation."""
    return F.when(F.col(call_id).isNotNull(), F.struct("conv_id", F.col(call_id).alias("call_id")))


def mark_repeats(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with a column ``again``: whether another row of the same key comes before."""
    place = F.row_number().over(Window.partitionBy("key").orderBy(*order))
    return rows.withColumn("again", place > 1)


def call_levels(calls: DataFrame) -> DataFrame:
    """Level of each call (key, turn, after: a key): how many calls it waits for in a row, null
    within or behind a circle.  Each round doubles the calls looked back over."""
    known = calls.select(F.col("key").alias("after")).distinct()
    ids = calls.groupBy("key").agg(F.min(F.struct("turn", "after"))["after"].alias("after"))
    state = saved(ids.join(known.withColumn("is_call", F.lit(True)), "after", "left").select(
        "key", F.when(F.col("is_call"), F.col("after")).alias("up"),
        F.when(F.col("is_call"), 1).otherwise(0).cast("long").alias("level")), "call-levels")
    total, reach = state.count(), 1
    while reach <= 2 * total and not state.where("up is not null").isEmpty():
        above = state.select(F.col("key").alias("up"), F.col("up").alias("next"),
                             F.col("level").alias("more"))
        state = saved(state.join(above, "up", "left").select(
            "key", F.col("next").alias("up"),
            (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")), "call-levels")
        reach *= 2
    return state.select("key", F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]
                    ) -> DataFrame:
    """One row per call and per result without a call: conv_id, call_id, level, turn, status and
    message.

    Takes calls (conv_id, turn, call_id, tool, arguments as JSON text, after: the call it waits
    for or null) and results (conv_id, turn, call_id, content).  Sorting a conversation by
    level, turn and call_id gives an order in which each call follows what it waits for.
    status is ``ok`` or the first that holds of ``repeated_id``, ``no_call``, ``circular``,
    ``unknown_tool``, ``bad_json``, ``bad_arguments`` (message names the place) and
    ``no_result``.  If a conversation repeats an id, its earliest call and result are linked; the
    others are rows of their own with status ``repeated_id`` and no level.  Rows without a
    call_id can't be linked: such calls have no result, such results no call.  Messages of
    unlinked rows hold what is there.
    """
    call, result = F.struct("turn", "conv_id", "call_id", "tool", "arguments"), \
        F.struct("turn", "conv_id", "call_id", "content")
    asked = calls.where("call_id is not null").select(
        call_key("call_id").alias("key"), "turn", call_key("after").alias("after"),
        call.alias("call"))
    # The order of call_levels first, so that both take the same call of a repeated id.
    asked = mark_repeats(asked, "turn", "after", "call").join(call_levels(asked), "key").select(
        "key", "call", "again", F.when(~F.col("again"), F.col("level")).alias("level"))
    answered = mark_repeats(results.where("call_id is not null").select(
        call_key("call_id").alias("key"), result.alias("result")), "result")
    a, b = asked.alias("a"), answered.alias("b")
    linked = a.join(b, (F.col("a.key") == F.col("b.key")) & ~F.col("a.again")
                    & ~F.col("b.again"), "full_outer").select(
        "call", "result", "level", F.coalesce("a.again", "b.again").alias("again"))
    loose = calls.where("call_id is null").select(
        call.alias("call"), F.lit(0).cast("long").alias("level"), F.lit(False).alias("again"))
    stray = results.where("call_id is null").select(
        result.alias("result"), F.lit(False).alias("again"))
    joined = linked.unionByName(loose, allowMissingColumns=True).unionByName(
        stray, allowMissingColumns=True).withColumn(
        "call_id", F.coalesce("call.call_id", "result.call_id"))
    known = dict(schemas)

    @F.pandas_udf("status string, message string")
    def checked(ids: pd.Series, is_call: pd.Series, tools: pd.Series, arguments: pd.Series,
                levels: pd.Series, is_result: pd.Series, contents: pd.Series,
                again: pd.Series) -> pd.DataFrame:
        rows = []
        for id_, call_, tool, text, level, result, content, repeated in zip(
                ids, is_call, tools, arguments, levels, is_result, contents, again):
            message = {"id": id_, "result": content} if result else {"id": id_}
            problem, status = None, "ok"
            if not call_:
                status = "no_call"
            else:
                message["tool"] = tool
                try:
                    value = json.loads(text or "", parse_constant=lambda name: 1 / 0)
                    canonical(value).encode()  # fails for what JSON text can't hold
                    message["arguments"] = value
                    problem = fault(value, known[tool]) if tool in known else None
                    status = "bad_arguments" if problem else "ok" if result else "no_result"
                except (ValueError, ZeroDivisionError, RecursionError):
                    status = "bad_json"
                if tool not in known:
                    status = "unknown_tool"
                if pd.isna(level):
                    status = "circular"
            if repeated:
                status = "repeated_id"
            if problem:
                message["problem"] = problem
            rows.append((status, canonical(message)))
        return pd.DataFrame(rows, columns=["status", "message"], dtype=object)

    return joined.select(
        F.coalesce("call.conv_id", "result.conv_id").alias("conv_id"), "call_id", "level",
        F.coalesce("call.turn", "result.turn").alias("turn"),
        checked("call_id", F.col("call").isNotNull(), "call.tool", "call.arguments", "level",
                F.col("result").isNotNull(), "result.content", "again").alias("found")
    ).select("conv_id", "call_id", "level", "turn", "found.*")
