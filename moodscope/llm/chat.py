"""Chat messages with tool calls, linked, ordered and serialised.

Results are joined to their calls by identifier.  A call whose arguments refer to
other calls' results comes after them, and a result follows its call.  Arguments
are checked against the tool's schema, and each message becomes canonical JSON.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.batches import map_rows
from moodscope.llm.shared import settled

#: JSON schema types and the Python types they allow.
TYPES = {"string": str, "integer": (int, float), "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def _parsed(text: str | None) -> object:
    try:
        return json.loads(text) if text is not None else None
    except (ValueError, RecursionError):
        return None


def _is(value: object, kind: object) -> bool:
    """Whether a value is of a JSON schema type; whole numbers are integers however they are written."""
    if not isinstance(kind, str) or not isinstance(value, TYPES.get(kind, ())) or isinstance(value, bool) and kind != "boolean":
        return False
    return kind != "integer" or isinstance(value, int) or value.is_integer()


def _listed(value: object, allowed: object) -> bool:
    # true equals 1 in Python, but not in JSON
    return isinstance(allowed, list) and json.dumps(value, sort_keys=True) in {json.dumps(a, sort_keys=True) for a in allowed}


def fits(value: object, schema: object) -> bool:
    """Whether a value fits a JSON schema.

    Looks at type, enum, const, required, properties, additionalProperties and items,
    at any depth; other keywords allow everything.  A value may refer to another
    call's result as {"$result": call id} instead.  What is no schema allows nothing.
    """
    if isinstance(schema, bool):
        return schema
    if not isinstance(schema, dict):
        return False
    if isinstance(value, dict) and set(value) == {"$result"}:
        return True
    kinds = schema.get("type", list(TYPES))
    if not any(_is(value, kind) for kind in (kinds if isinstance(kinds, list) else [kinds])):
        return False
    if "enum" in schema and not _listed(value, schema["enum"]) or "const" in schema and not _listed(value, [schema["const"]]):
        return False
    if isinstance(value, list):
        return all(fits(v, schema.get("items", True)) for v in value)
    if isinstance(value, dict):
        fields, required, others = schema.get("properties", {}), schema.get("required", []), schema.get("additionalProperties", True)
        if not isinstance(fields, dict) or not isinstance(required, list):
            return False
        return all(isinstance(k, str) and k in value for k in required) and all(fits(v, fields.get(k, others)) for k, v in value.items())
    return True


def _ordered_calls(calls: DataFrame) -> DataFrame:
    """depth and place of each call: after all calls that it refers to; calls in a circle are left out.

    Each pass orders the calls whose references are all in order, so the passes
    are as many as the longest chain is long.
    """
    needs = calls.select("conv", "call_id", "turn", F.explode_outer(F.array_distinct(F.expr(r"regexp_extract_all(arguments, '\\{\\s*\"\\$result\"\\s*:\\s*\"([^\"]+)\"\\s*\\}', 1)"))).alias("needed"))
    needs = settled(needs.join(calls.select("conv", F.col("call_id").alias("needed"), F.lit(True).alias("there")), ["conv", "needed"], "left"))
    done = settled(needs.groupBy("conv", "call_id").agg(F.max("turn").alias("place"), F.count("there").alias("n")).where("n = 0").select("conv", "call_id", "place", F.lit(0).alias("depth")))
    waiting = needs.where("there").join(done.select("conv", "call_id"), ["conv", "call_id"], "left_anti")
    while True:
        met = waiting.join(done.select("conv", F.col("call_id").alias("needed"), "place", "depth"), ["conv", "needed"], "left")
        ready = met.groupBy("conv", "call_id").agg(F.greatest(F.max("turn"), F.max("place")).alias("place"), (F.max("depth") + 1).alias("depth"), F.count("*").alias("n"), F.count("depth").alias("m"))
        ready = settled(ready.where("n = m").drop("n", "m"))
        if ready.isEmpty():
            return done
        done = settled(done.union(ready))
        waiting = settled(waiting.join(ready.select("conv", "call_id"), ["conv", "call_id"], "left_anti"))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every message as canonical JSON, with its place in the conversation.

    messages has conv_id, turn, role, text, call_id, tool and arguments (JSON text);
    a call is an assistant's message with a call_id, a result a tool's.  tools has
    tool and parameters (a JSON schema).  Returns conv_id, turn, place, depth, step,
    problem and message, one row per input row; ordering a conversation by place,
    depth, step and turn puts every call after the results it needs.  problem is
    null or the first of: no_call, no_result, repeated_call, unknown_tool,
    invalid_arguments, circular.  A message without conversation, turn or
    identifier is linked to nothing and keeps its turn.  If an identifier is used
    for several calls in a conversation, results belong to the earliest.
    """
    rows = settled(messages.select(
        F.monotonically_increasing_id().alias("row"), F.col("conv_id").cast("string").alias("conv"), "conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", "call_id", "tool", "arguments"))
    linked = F.col("conv").isNotNull() & F.col("call_id").isNotNull()
    calls = rows.where(linked & (F.col("role") == "assistant")).groupBy("conv", "call_id").agg(F.min(F.struct("turn", "row", "arguments")).alias("call"))
    calls = calls.select("conv", "call_id", F.coalesce("call.turn", F.lit(0)).alias("turn"), F.col("call.row").alias("first"), F.coalesce("call.arguments", F.lit("")).alias("arguments"))
    answered = rows.where(linked & (F.col("role") == "tool")).select("conv", "call_id", F.lit(True).alias("answered")).distinct()
    links = calls.select("conv", "call_id", "first").join(_ordered_calls(calls), ["conv", "call_id"], "left").join(answered, ["conv", "call_id"], "left")
    schemas = tools.groupBy("tool").agg(F.min("parameters").alias("parameters")).where("tool is not null")
    joined = rows.join(links, ["conv", "call_id"], "left").join(schemas, "tool", "left")

    def start():
        def run(rows):
            for row, role, text, call_id, tool, arguments, parameters, first, answered, place in rows:
                message: dict[str, object] = {"role": role, "content": text}
                problem, given = None, _parsed(arguments)
                if role == "tool":
                    message["tool_call_id"] = call_id
                    problem = None if first is not None else "no_call"
                elif role == "assistant" and call_id is not None:
                    message["tool_calls"] = [{"id": call_id, "type": "function", "function": {"name": tool, "arguments": given if given is not None else arguments}}]
                    checks = [(not answered, "no_result"), (first != row, "repeated_call"), (parameters is None, "unknown_tool"), (not isinstance(given, dict) or not fits(given, _parsed(parameters)), "invalid_arguments"), (place is None, "circular")]
                    problem = next((name for failed, name in checks if failed), None)
                yield row, problem, json.dumps(message, ensure_ascii=False, sort_keys=True, separators=(",", ":"))

        return run

    written = map_rows(joined.select("row", "role", "text", "call_id", "tool", "arguments", "parameters", "first", "answered", "place"), "row long, problem string, message string", start)
    own = F.col("role").isin("assistant", "tool")
    placed = joined.select("row", "conv_id", "turn", F.when(own, F.coalesce("place", "turn")).otherwise(F.col("turn")).alias("place"), F.when(own, F.coalesce("depth", F.lit(0))).otherwise(0).alias("depth"), F.when(F.col("role") == "tool", 1).otherwise(0).alias("step"))
    return placed.join(written, "row").drop("row")
