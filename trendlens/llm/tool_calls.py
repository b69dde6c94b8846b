"""Linking tool calls of conversations with their results.

Calls and results are joined on conversation and call id. Arguments are
read as variants and checked against the tool's schema. A call may need
the results of others; calls are put in steps so that each comes after
what it needs. The exchange is written as canonical JSON: keys in order,
no white space.

Only DataFrame operations are used, and no operation gathers the rows of
a conversation, so a conversation can hold any number of calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.session import written

KEY = ["conv_id", "call_id"]
#: Names of JSON types, and the beginnings of the SQL types that a variant's value of that type has.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT|DECIMAL\\(\\d+,0\\)",
    "number": "BIGINT|DECIMAL|DOUBLE|FLOAT",
    "boolean": "BOOLEAN",
    "array": "ARRAY",
    "object": "OBJECT",
    "null": "VOID",
}


def _first_of_each(rows: DataFrame, values: list[str]) -> DataFrame:
    """One row a call id: the earliest turn's values (then the smallest), and how many rows there were."""
    return rows.groupBy(*KEY).agg(F.min(F.struct("turn", *values)).alias("first"), F.count("*").alias("times")).select(
        *KEY, "first.*", "times"
    )


def _argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with the arguments: null schema, no JSON object, missing, mistyped and unknown ones, in order."""
    held = F.map_keys(arguments)
    types = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
    missing = F.transform(
        F.filter(parameters, lambda p: p["required"] & ~F.array_contains(held, p["name"])),
        lambda p: F.concat(F.lit("missing "), p["name"]),
    )
    mistyped = F.transform(
        F.filter(
            parameters,
            lambda p: F.array_contains(held, p["name"])
            & ~F.regexp_like(F.schema_of_variant(arguments[p["name"]]), F.concat(F.lit("^("), types[p["type"]], F.lit(")"))),
        ),
        lambda p: F.concat(F.lit("not "), p["type"], F.lit(": "), p["name"]),
    )
    known = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(F.array_except(held, known), lambda x: F.concat(F.lit("unknown "), x))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.array_sort(F.concat(missing, mistyped, unknown)))
    )


def order_calls(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): each call's step comes after those of the calls it needs; null inside a cycle.

    calls has one row a call id, needs the columns conv_id, call_id and
    needed_id. Needs of calls that do not exist are left out. There are as
    many rounds as the longest chain of needs has calls.
    """
    names = calls.select(*KEY)
    needed = names.withColumnRenamed("call_id", "needed_id")
    waits = written(needs.join(names, KEY, "left_semi").join(needed, ["conv_id", "needed_id"], "left_semi").distinct(), "needs")
    placed = names.join(waits, KEY, "left_anti").withColumn("step", F.lit(0))
    step = 0
    while not waits.isEmpty():
        step += 1
        blocked = waits.select(*KEY).distinct().withColumnRenamed("call_id", "needed_id")
        left = written(waits.join(blocked, ["conv_id", "needed_id"], "left_semi").select(*waits.columns), "needs")
        freed = waits.select(*KEY).distinct().join(left, KEY, "left_anti")
        if freed.isEmpty():
            return placed.unionByName(waits.select(*KEY).distinct().withColumn("step", F.lit(None).cast("int")))
        placed, waits = placed.unionByName(freed.withColumn("step", F.lit(step))), left
    return placed


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame, needs: DataFrame) -> DataFrame:
    """One row for each call id of a conversation, called or answered.

    calls: conv_id, turn, call_id, name, arguments (JSON text).
    results: conv_id, turn, call_id, content.
    tools: name, parameters (array of struct name, type, required), one row a tool.
    needs: conv_id, call_id, needed_id.

    Returns conv_id, call_id, step, name, call_turn, result_turn, calls and
    results (rows with that id; the earliest one counts), status, problems
    and message, the canonical JSON. status is `linked`, `unanswered` (no
    result), `uncalled` (no call), `early` (the result comes before the
    call), `cyclic` or `invalid` (see problems). Rows with a null
    conversation or call id link with nothing and are left out.
    """
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    made = written(_first_of_each(calls.where(named), ["name", "arguments"]), "calls")
    given = _first_of_each(results.where(named), ["content"])
    parsed = F.try_parse_json("arguments")
    checked = (
        made.join(tools.select("name", "parameters"), "name", "left")
        .withColumn("_parsed", parsed)
        .withColumn("_held", F.when(F.schema_of_variant("_parsed").startswith("OBJECT"), F.col("_parsed").cast("map<string,variant>")))
        .select(
            *KEY, "name", F.col("turn").alias("call_turn"), F.col("times").alias("calls"), F.col("_parsed").alias("arguments"),
            _argument_problems(F.col("_held"), F.col("parameters")).alias("problems"),
        )
    )
    answers = given.select(*KEY, F.col("turn").alias("result_turn"), F.col("times").alias("results"), "content")
    linked = checked.join(order_calls(made, needs), KEY, "left").join(answers, KEY, "full")
    status = (
        F.when(F.col("calls").isNull(), "uncalled")
        .when(F.size("problems") > 0, "invalid")
        .when(F.col("step").isNull(), "cyclic")
        .when(F.col("results").isNull(), "unanswered")
        .when(F.col("result_turn") < F.col("call_turn"), "early")
        .otherwise("linked")
    )
    message = F.to_json(
        F.struct("arguments", F.col("call_id").alias("id"), "name", F.col("content").alias("result")), {"ignoreNullFields": "false"}
    )
    return linked.select(
        *KEY, "step", "name", "call_turn", "result_turn",
        F.coalesce("calls", F.lit(0)).alias("calls"), F.coalesce("results", F.lit(0)).alias("results"),
        status.alias("status"), F.coalesce("problems", F.array().cast("array<string>")).alias("problems"), message.alias("message"),
    )
