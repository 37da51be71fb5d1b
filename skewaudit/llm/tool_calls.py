"""Tool calls of conversations: linked with their results, put in order, checked and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skewaudit.llm.storage import stored

#: An argument of this form stands for the result of another call of the conversation.
REFERENCE = '"[$]result:([^"]+)"'


def steps(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and step of each call: 0 if it needs no other call's result, else one more than those it needs.

    Calls that need each other have a null step, and so have those that need them. References
    to unknown calls don't count here.
    """
    needs = calls.select("conv_id", "call_id", F.explode_outer(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))).alias("needed"))
    every = calls.select("conv_id", F.col("call_id").alias("needed"), F.lit(True).alias("there"))
    waiting = stored(needs.join(every, ["conv_id", "needed"], "left").where("there").select("conv_id", "call_id", "needed"), "needs")
    known = calls.select("conv_id", "call_id").join(waiting, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(0))
    done = newest = stored(known, "steps")
    step = 0
    while not newest.isEmpty() and not waiting.isEmpty():
        step += 1
        ready = done.select("conv_id", F.col("call_id").alias("needed"), F.lit(1).alias("ready"))
        state = waiting.join(ready, ["conv_id", "needed"], "left").groupBy("conv_id", "call_id")
        newest = stored(state.agg(F.count_if(F.col("ready").isNull()).alias("open")).where("open = 0").select("conv_id", "call_id", F.lit(step).alias("step")), "steps")
        waiting = stored(waiting.join(newest, ["conv_id", "call_id"], "left_anti"), "needs")
        done = done.union(newest)
    return done.union(waiting.select("conv_id", "call_id", F.lit(None).cast("int")).distinct())


def faults(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """conv_id, call_id and faults (ascending) of each call whose arguments don't fit its tool's schema.

    ``schemas`` has one row per parameter: tool, parameter, type (string, integer, number or
    boolean) and required. A reference to another result fits any type.
    """
    values = F.try_parse_json("arguments")
    readable = calls.select("conv_id", "call_id", "tool", F.when(values.isNotNull(), F.from_json("arguments", "map<string,variant>")).alias("values"))
    tools = schemas.groupBy("tool").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("parameters"))  # one row per tool
    checked = readable.join(tools, "tool", "left")
    given = F.explode_outer(F.map_entries("values"))
    kinds = checked.select("conv_id", "call_id", "parameters", F.col("values").isNull().alias("broken"), given.alias("value"))
    kinds = kinds.select("conv_id", "call_id", "parameters", "broken", F.col("value.key").alias("given"), F.schema_of_variant("value.value").alias("kind"), F.to_json("value.value").alias("json"))
    own = F.get(F.filter("parameters", lambda p: p["parameter"] == F.col("given")), F.lit(0))["type"]
    expected = F.when(own == "string", "STRING").when(own == "boolean", "BOOLEAN").when(own == "integer", "BIGINT").when(own == "number", "BIGINT|DOUBLE|DECIMAL.*")
    fault = (
        F.when(F.col("parameters").isNull(), "unknown tool")
        .when(F.col("broken"), "arguments are not an object")
        .when(F.col("given").isNotNull() & own.isNull(), F.concat(F.lit("unknown: "), "given"))
        .when(~F.rlike("json", F.lit(f"^{REFERENCE}$")) & ~F.rlike("kind", F.concat(F.lit("^("), expected, F.lit(")$"))), F.concat(F.lit("wrong type: "), "given"))
    )
    wrong = kinds.select("conv_id", "call_id", fault.alias("fault"))
    required = checked.where("values is not null").select("conv_id", "call_id", "values", F.explode("parameters").alias("p")).where("p.required")
    missing = required.where(~F.map_contains_key("values", F.col("p.parameter"))).select("conv_id", "call_id", F.concat(F.lit("missing: "), "p.parameter").alias("fault"))
    return wrong.union(missing).where("fault is not null").groupBy("conv_id", "call_id").agg(F.array_sort(F.collect_set("fault")).alias("faults"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: conv_id, call_id, turn, step, result_turn, faults and record.

    ``calls`` has conv_id, turn, call_id, tool and arguments (JSON); ``results`` has conv_id,
    turn, call_id and content. In the order of step, turn and call_id, every call comes after
    those whose results it needs. ``record`` is the call with its result as JSON with sorted
    keys and no spaces. Of calls with one identifier the earliest counts, and so does the
    earliest later result; a call without a result has a null one. Rows without a conv_id or
    call_id can't be linked and are left out.
    """

    def earliest(df: DataFrame, *order: str) -> DataFrame:
        first = F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy(*order))
        return df.where("conv_id is not null and call_id is not null").withColumn("nth", first).where("nth = 1").drop("nth")

    calls = stored(earliest(calls.select("conv_id", "turn", "call_id", "tool", "arguments"), "turn", "tool", "arguments"), "calls")
    answers = results.select("conv_id", "call_id", F.col("turn").alias("result_turn"), "content")
    later = answers.join(calls.select("conv_id", "call_id", "turn"), ["conv_id", "call_id"]).where("result_turn > turn").drop("turn")
    key = ["conv_id", "call_id"]
    linked = calls.join(earliest(later, "result_turn", "content"), key, "left").join(steps(calls), key, "left").join(faults(calls, schemas), key, "left")
    parsed = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct(F.col("arguments").alias("unreadable"))))
    text = {name: F.coalesce(F.get(F.split(F.to_json(F.array(name)), r"^\[|\]$"), F.lit(1)), F.lit("null")) for name in ("call_id", "content", "tool")}
    record = F.concat(F.lit('{"arguments":'), parsed, F.lit(',"id":'), text["call_id"], F.lit(',"result":'), text["content"], F.lit(',"tool":'), text["tool"], F.lit("}"))
    return linked.select(*key, "turn", "step", "result_turn", F.coalesce("faults", F.array().cast("array<string>")).alias("faults"), record.alias("record"))
