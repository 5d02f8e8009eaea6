"""Chat messages with tool calls, linked to their results and written as canonical JSON.

Calls and results meet in a join on conversation and call identifier. A call comes after the calls
whose results it uses, and a result follows its call. Arguments are checked against the tool's
schema. Each message is one row with a sortable place, so a conversation of any length is never
gathered in one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import checkpointed

_TYPES = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None)}


def schema_error(value: object, schema: Mapping[str, object], where: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks ``schema``: type, enum, required, properties, items."""
    kind = schema.get("type")
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    fits = number and (kind == "number" or value % 1 == 0) if kind in ("number", "integer") else kind is None or isinstance(value, _TYPES[kind])
    if not fits:
        return f"{where} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{where} is not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{where}.{name} is missing"
        for name in sorted(value):
            if name in known:
                if error := schema_error(value[name], known[name], f"{where}.{name}"):
                    return error
            elif schema.get("additionalProperties") is False:
                return f"{where}.{name} is unknown"
    if isinstance(value, list) and "items" in schema:
        return next((e for i, x in enumerate(value) if (e := schema_error(x, schema["items"], f"{where}[{i}]"))), None)
    return None


def canonical(value: object) -> str:
    """JSON with sorted keys, no white space and characters as they are.

    Raises ``ValueError`` for what JSON cannot hold: numbers beyond a double and halves of characters.
    """
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def _ranked(calls: DataFrame) -> DataFrame:
    """Add ``rank``: 0, or one more than the highest rank among the calls that a call uses.

    Unknown identifiers do not count. Calls that use each other in a circle have a null rank.
    """
    key = ["conv_id", "call_id"]
    named = calls.select(*key).distinct()
    uses = calls.select(*key, F.explode("uses").alias("used")).distinct().join(named.toDF("conv_id", "used"), ["conv_id", "used"], "left_semi")
    edge = F.struct("used", F.lit(1).cast("long").alias("steps"))
    # ``rank`` is what is known so far; it is final for calls without open uses.
    nodes = checkpointed(named.join(uses.groupBy(*key).agg(F.collect_list(edge).alias("open")), key, "left").select(
        *key, F.lit(0).cast("long").alias("rank"), F.coalesce("open", F.array().cast("array<struct<used:string,steps:bigint>>")).alias("open")))
    is_open = F.size("open") > 0
    before, left = None, nodes.where(is_open).count()
    # Some call gets its rank in every round, unless all that are left lead into circles.
    while left and left != before:
        # A use of a call with a single open use skips to that one, so a chain's open part halves in each round.
        target = nodes.select("conv_id", F.col("call_id").alias("used"), F.col("rank").alias("used_rank"), F.col("open").alias("next"))
        # Steps only get this high in circles, whose ranks are not used.
        far = F.lit(1 << 40)
        reached = nodes.where(is_open).select(*key, "rank", F.explode("open").alias("use")).select(*key, "rank", "use.*").join(
            target, ["conv_id", "used"]).select(
            *key, F.least(far, F.greatest("rank", F.col("steps") + F.col("used_rank"))).alias("rank"),
            F.when(F.size("next") == 1, F.col("next")[0]["used"]).when(F.size("next") > 1, F.col("used")).alias("used"),
            F.when(F.size("next") == 1, F.least(far, F.col("steps") + F.col("next")[0]["steps"])).otherwise(F.col("steps")).alias("steps"))
        merged = reached.groupBy(*key, "used").agg(F.max("rank").alias("rank"), F.max("steps").alias("steps")).groupBy(*key).agg(
            F.max("rank").alias("rank"), F.collect_list(F.when(F.col("used").isNotNull(), F.struct("used", "steps"))).alias("open"))
        nodes = checkpointed(nodes.where(~is_open).union(merged))
        before, left = left, nodes.where(is_open).count()
    return calls.join(nodes.where(~is_open).select(*key, F.col("rank").cast("int").alias("rank")), key, "left")


def link_tool_calls(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, object]]) -> DataFrame:
    """All messages, calls and results as canonical JSON in an order that respects their links.

    ``messages``: conv_id, turn, role, text. ``calls``: conv_id, turn, call_id, tool, arguments
    (JSON) and uses (identifiers of calls whose results it needs). ``results``: conv_id, call_id,
    text. Sort by conv_id, turn, rank, call_id and step to read a conversation.

    ``status`` is ``ok``, ``no result``, ``no call``, ``circular``, or how the arguments break the
    schema. Calls with an unknown tool or unreadable arguments keep them as text. Rows without an
    identifier link to nothing; equal rows each stay. Null texts are null in the JSON.
    """
    key = ["conv_id", "call_id"]
    ranked = _ranked(calls.select("conv_id", "turn", "call_id", "tool", "arguments", "uses"))
    answered = results.select(*key).distinct().withColumn("answered", F.lit(True))
    placed = ranked.groupBy(*key).agg(F.min("turn").alias("turn"), F.min("rank").alias("rank"), F.lit(True).alias("called"))
    none = F.lit(None).cast("string")
    said = messages.select("conv_id", "turn", F.lit(-1).alias("rank"), none.alias("call_id"), F.lit(0).alias("step"), "role", "text", none.alias("tool"), F.lit("ok").alias("status"))
    asked = ranked.join(answered, key, "left").select(
        "conv_id", "turn", "rank", "call_id", F.lit(1).alias("step"), F.lit("assistant").alias("role"), F.col("arguments").alias("text"), "tool",
        F.when(F.col("rank").isNull() & F.col("call_id").isNotNull(), "circular").when(F.col("answered").isNull(), "no result").otherwise("ok").alias("status"))
    given = results.select(*key, "text").join(placed, key, "left").select(
        "conv_id", "turn", "rank", "call_id", F.lit(2).alias("step"), F.lit("tool").alias("role"), "text", none.alias("tool"),
        F.when(F.col("called").isNull(), "no call").otherwise("ok").alias("status"))

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, statuses = [], []
            for row in batch.to_pylist():
                status, message = row["status"], {"role": row["role"]}
                if row["step"] == 1:
                    arguments = row["text"]
                    try:
                        arguments = json.loads(arguments or "")
                        canonical(arguments)
                        error = schema_error(arguments, schemas[row["tool"]]) if row["tool"] in schemas else "unknown tool"
                    except (ValueError, RecursionError):
                        # Also for nesting too deep to read; the text is kept as it is.
                        arguments, error = row["text"], "arguments are not JSON"
                    status = error or status
                    message["tool_call"] = {"id": row["call_id"], "name": row["tool"], "arguments": arguments}
                else:
                    message["content"] = row["text"]
                    if row["step"] == 2:
                        message["tool_call_id"] = row["call_id"]
                lines.append(canonical(message))
                statuses.append(status)
            kept = batch.select(["conv_id", "turn", "rank", "call_id", "step", "role"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(statuses, pa.string()), pa.array(lines, pa.string())], [*kept.schema.names, "status", "json"])

    rows = said.union(asked).union(given)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    names = ("conv_id", "turn", "rank", "call_id", "step", "role")
    return rows.mapInArrow(serialise, ", ".join(f"{n} {kinds[n]}" for n in names) + ", status string, json string")
