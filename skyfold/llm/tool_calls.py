"""Format chats with tool calls: link results, order messages, check arguments, write canonical JSON.

A call and its results share an identifier. A call may need the results of other
calls, which must then come before it. All work is joins on identifiers and
expressions over single rows; a conversation is never gathered in one place, so
one that holds a third of all messages needs no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.shared import stored

#: JSON type names of parameters, and the patterns of a value's type that they allow.
TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
    "array": "ARRAY.*", "object": "OBJECT.*",
}


def _placed_calls(messages: DataFrame) -> DataFrame:
    """Each call id once, with the first turn it can stand at and its level among the calls it needs.

    A call that waits for itself, directly or through others, gets no level.
    """
    calls = stored(
        messages.where("tool is not null and call_id is not null").groupBy("conv_id", "call_id")
        .agg(F.min("turn").alias("turn"), F.count("*").alias("uses"), F.min_by("needs", F.struct("turn", F.to_json("needs"))).alias("needs")),
        "calls",
    )
    answers = stored(
        messages.where("tool is null and call_id is not null").groupBy("conv_id", "call_id").agg(F.max("turn").alias("answered"), F.count("*").alias("answers"))
        .join(calls.select("conv_id", "call_id"), ["conv_id", "call_id"]),
        "answers",
    )
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    needs = stored(
        calls.select("conv_id", "call_id", F.explode(F.array_distinct("needs")).alias("need")).join(known, ["conv_id", "need"]), "needs")
    waiting = needs.select("conv_id", "call_id").distinct()
    at = calls.select("conv_id", "call_id", "turn")
    placed = stored(at.join(waiting, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(0)), "placed")
    parts, fresh = [placed], placed
    while needs.limit(1).count():
        # Needs that the last turn placed are settled; a call with none left takes its place.
        reached = fresh.join(answers.select("conv_id", "call_id", "answered"), ["conv_id", "call_id"], "left").select("conv_id", F.col("call_id").alias("need"), F.greatest("turn", "answered").alias("until"), F.col("level").alias("below"))
        open_needs = needs.select("conv_id", "call_id", "need", *(["until", "below"] if "until" in needs.columns else [F.lit(None).cast("long").alias("until"), F.lit(None).cast("int").alias("below")]))
        met = stored(
            open_needs.alias("n").join(reached.alias("r"), ["conv_id", "need"], "left")
            .select("conv_id", "call_id", "need", F.coalesce("n.until", "r.until").alias("until"), F.coalesce("n.below", "r.below").alias("below")), "needs")
        ready = met.groupBy("conv_id", "call_id").agg(F.max("until").alias("until"), F.max("below").alias("below"), F.count("*").alias("all"), F.count("below").alias("met")).where("all = met")
        fresh = stored(ready.join(at, ["conv_id", "call_id"]).select("conv_id", "call_id", F.greatest("turn", "until").alias("turn"), (F.col("below") + 1).alias("level")), "placed")
        if not fresh.limit(1).count():
            break
        parts.append(fresh)
        needs = stored(met.join(fresh.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti"), "needs")
    placed = parts[0]
    for part in parts[1:]:
        placed = placed.unionByName(part)
    return (
        calls.select("conv_id", "call_id", F.col("turn").alias("called"), "uses").join(answers, ["conv_id", "call_id"], "left")
        .join(placed.withColumnRenamed("turn", "ready"), ["conv_id", "call_id"], "left")
    )


def argument_faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments (a variant), given the tool's parameters; empty if nothing is.

    ``parameters`` is an array of structs with name, type and required.
    """
    given = F.try_variant_get(arguments, "$", "map<string,variant>")

    def fault(p: Column) -> Column:
        value = F.try_element_at(given, p["name"])
        kind = F.schema_of_variant(value)
        allowed = F.element_at(F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair)), p["type"])
        missing = F.coalesce(kind, F.lit("VOID")) == "VOID"
        return (
            F.when(missing & p["required"], F.concat(F.lit("missing "), p["name"]))
            .when(~missing & ~F.rlike(kind, F.concat(F.lit("^("), allowed, F.lit(")$"))), F.concat(F.lit("not "), p["type"], F.lit(" "), p["name"]))
        )

    names = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(F.array_except(F.map_keys(given), names), lambda n: F.concat(F.lit("unknown "), n))
    found = F.concat(F.filter(F.transform(parameters, fault), lambda x: x.isNotNull()), unknown)
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("no JSON object")))
        .otherwise(F.array_sort(found))
    )


def formatted_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message, ready to be written in the order of conv_id, at_turn, at_level, turn and json.

    ``messages`` has conv_id, turn, role, text, call_id, tool, arguments (JSON text)
    and needs (ids of calls whose results this one uses). A row with a tool is a
    call; one with a call_id alone is a result. ``tools`` has tool and parameters,
    one row for each tool.

    linked tells whether a call has a result, or a result its call; it is null for
    other messages. faults lists what is wrong: arguments that don't fit the tool,
    an id that is used twice, a call that waits for itself. json is the message
    with sorted keys, without spaces and without null fields. A needed id that no
    call has is passed over. Null turns count as 0, and a null text is left out.
    """
    own = messages.select("conv_id", F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), "role", "text", "call_id", "tool", "arguments", "needs")
    calls = _placed_calls(own).withColumnsRenamed({"conv_id": "c_conv", "call_id": "c_call"})
    parameters = tools.select(F.col("tool").alias("t_tool"), "parameters")
    rows = (
        own.join(calls, (F.col("conv_id") == F.col("c_conv")) & (F.col("call_id") == F.col("c_call")), "left")
        .join(parameters, F.col("tool") == F.col("t_tool"), "left").withColumn("given", F.try_parse_json("arguments"))
    )
    call, result = F.col("tool").isNotNull(), F.col("tool").isNull() & F.col("call_id").isNotNull()
    placed = F.col("ready").isNotNull()
    faults = F.concat(
        F.when(call, argument_faults(F.col("given"), F.col("parameters"))).otherwise(F.array().cast("array<string>")),
        F.when(call & (F.col("uses") > 1), F.array(F.lit("repeated id"))).otherwise(F.array().cast("array<string>")),
        F.when(call & F.col("call_id").isNotNull() & ~placed, F.array(F.lit("waits for itself"))).otherwise(F.array().cast("array<string>")),
    )
    # Fields in alphabetical order; a variant writes its own keys sorted.
    body = F.to_json(F.struct(
        F.when(call, F.coalesce("given", F.to_variant_object(F.array("arguments")))).alias("arguments"), F.col("call_id").alias("id"), "role", F.col("text").alias("text"), "tool"))
    return rows.select(
        "conv_id", "turn", "role", F.when(placed, F.greatest("turn", "ready")).otherwise(F.col("turn")).alias("at_turn"),
        F.when(placed, 2 * F.col("level") + F.when(result, 1).otherwise(0)).otherwise(0).cast("int").alias("at_level"),
        "call_id", F.when(call, F.col("answers").isNotNull()).when(result, F.col("called").isNotNull()).alias("linked"), faults.alias("faults"), body.alias("json"),
    )
