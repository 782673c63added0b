"""Tool calls of chat transcripts, linked to their results and written as canonical JSON.

Calls and results meet by identifier within their conversation.  A call may name an earlier call whose result it uses; calls are
put in an order in which such results always come first.  Arguments are checked against the tool's
schema.  Everything is built-in functions; one row stays one row, so a transcript of any length fits.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import SMALL_TABLE_ROWS, stored

# The start of Spark's type name for a JSON value of each schema type.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DECIMAL|DOUBLE)", "boolean": "BOOLEAN", "object": "OBJECT", "array": "ARRAY"}


def order_calls(calls: DataFrame) -> DataFrame:
    """``call_id, step``: 0 for a call that needs no other, else one more than the call it needs.

    Each round doubles the distance looked back, so a chain of n calls takes log2(n) rounds.  ``step``
    is NULL for calls that wait for each other in a circle, or for such a call.
    """
    links = calls.join(calls.select(F.col("call_id").alias("after")), "after", "left_semi").select("call_id", "after")
    left = calls.select("call_id").join(links, "call_id", "left")
    state = stored(left.select("call_id", "after", F.when(F.col("after").isNull(), 0).otherwise(1).cast("long").alias("step")), "call-order")
    waiting, rounds = state.where(F.col("after").isNotNull()).count(), 0
    while waiting and 2**rounds <= 2 * state.count():
        other = state.select(F.col("call_id").alias("after"), F.col("after").alias("next"), F.col("step").alias("further"))
        moved = state.join(other, "after", "left").select("call_id", F.col("next").alias("after"), (F.col("step") + F.coalesce("further", F.lit(0))).alias("step"))
        state, rounds = stored(moved, "call-order"), rounds + 1
        waiting = state.where(F.col("after").isNotNull()).count()
    return state.select("call_id", F.when(F.col("after").isNull(), F.col("step")).alias("step"))


def order_unnamed_calls(calls: DataFrame, steps: DataFrame) -> DataFrame:
    """``calls``, which have no id, with a ``step``: nothing waits for them, so it follows from the call they need."""
    free, waiting = calls.where(F.col("after").isNull()), calls.where(F.col("after").isNotNull())
    needed = steps.select(F.col("key").alias("needed"), (F.col("step") + 1).alias("step"), F.lit(True).alias("known"))
    waiting = waiting.withColumn("needed", F.struct("conv_id", F.col("after").alias("call_id"))).join(needed, "needed", "left")
    step = F.when(F.col("known"), F.col("step")).otherwise(0)
    return free.withColumn("step", F.lit(0).cast("long")).unionByName(waiting.withColumn("step", step).select(*calls.columns, "step"))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """Messages for arguments (a map of values) that are missing, unknown or of the wrong type."""
    given = lambda p: F.map_contains_key(arguments, p["parameter"])

    def right_type(p: Column) -> Column:
        found = F.schema_of_variant(arguments[p["parameter"]])
        return functools.reduce(operator.or_, [(p["type"] == name) & found.rlike(f"^{pattern}") for name, pattern in JSON_TYPES.items()])

    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~given(p)), lambda p: F.concat(F.lit("missing: "), p["parameter"]))
    wrong = F.transform(F.filter(parameters, lambda p: given(p) & ~right_type(p)), lambda p: F.concat(F.lit("not "), p["type"], F.lit(": "), p["parameter"]))
    names = F.transform(parameters, lambda p: p["parameter"])
    unknown = F.transform(F.array_except(F.map_keys(arguments), names), lambda k: F.concat(F.lit("unknown: "), k))
    return F.array_sort(F.concat(missing, wrong, unknown))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """``conv_id, call_id, step, errors, json``, one row per call.

    ``calls`` has ``conv_id, call_id, name, arguments`` (JSON text) and ``after`` (a call id or NULL);
    ``results`` has ``conv_id, call_id, content``; ``schemas`` has ``name, parameter, type, required``.

    Identifiers, and so ``after``, hold within a conversation; calls without a conversation form one.
    ``json`` holds arguments, id, name and result with sorted keys and no spaces.  Calls without an id
    can have no result and are returned with an error.  Equal calls count once.  Different calls that share
    an id are all returned, with an error and the step that follows from their smallest ``after``.  Of
    several results the smallest counts, with an error.  A missing result or unreadable arguments are
    NULL in the JSON and named in ``errors``, as are unknown tools and circular order; ``after`` that
    names no call counts as none.  Without calls the result is empty; without schemas all tools are unknown.
    """
    key = lambda name: F.struct("conv_id", F.col(name).alias("call_id"))
    every = stored(calls.select("conv_id", "call_id", "name", "arguments", "after").distinct().withColumn("key", key("call_id")), "calls")
    calls, unnamed = every.where(F.col("call_id").isNotNull()), every.where(F.col("call_id").isNull())
    ids = calls.groupBy("key").agg(F.min("after").alias("after"), (F.count("*") > 1).alias("shared"))
    ids = stored(ids.select("key", F.when(F.col("after").isNotNull(), F.struct("key.conv_id", F.col("after").alias("call_id"))).alias("after"), "shared"), "call-ids")
    steps = order_calls(ids.select(F.col("key").alias("call_id"), "after")).withColumnRenamed("call_id", "key")
    answers = results.where(F.col("call_id").isNotNull()).groupBy(key("call_id").alias("key")).agg(
        F.min("content").alias("content"), (F.min("content") != F.max("content")).alias("several"), F.lit(True).alias("answered")
    )
    tools = schemas.where(F.col("parameter").isNotNull()).groupBy("name").agg(
        F.collect_set(F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters")
    )
    if tools.limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS:
        tools = F.broadcast(tools)
    linked = calls.join(steps, "key").join(ids.where("shared").select("key", "shared"), "key", "left").join(answers, "key", "left")
    linked = linked.unionByName(order_unnamed_calls(unnamed, steps), allowMissingColumns=True).join(tools, "name", "left")
    parsed = F.try_parse_json("arguments")
    linked = linked.withColumn("parsed", parsed).withColumn("given", F.try_variant_get("parsed", "$", "map<string,variant>"))
    note = lambda wrong, text: F.when(wrong, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    errors = F.concat(
        note(F.col("step").isNull(), "circular order"),
        note(F.col("call_id").isNull(), "no id"),
        note(F.col("shared"), "id of several calls"),
        note(F.col("answered").isNull(), "no result"),
        note(F.col("several"), "several results"),
        note(F.col("parameters").isNull(), "unknown tool"),
        note(F.col("given").isNull(), "unreadable arguments"),
        F.coalesce(argument_errors(F.col("given"), F.col("parameters")), F.array().cast("array<string>")),
    )
    record = F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result"))
    return linked.select("conv_id", "call_id", "step", errors.alias("errors"), F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))
