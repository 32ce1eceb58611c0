"""Link tool calls of conversations with their results and write them as canonical JSON.

Calls and results meet in a join on conversation and call id.  Calls can build on results
of others by naming them as ``{"$ref": "<call id>"}`` anywhere in their arguments; they are
put in an order in which every call comes after those it builds on.  Arguments are checked
against the tool's schema.  A conversation is never gathered into one task, so one that
holds a third of all rows is no slower than many small ones.
"""

from __future__ import annotations

import json
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import materialize

KEY = ["conv_id", "call_id"]
TYPES = {
    "string": str, "boolean": bool, "object": dict, "array": list, "null": type(None), "number": (int, float), "integer": int,
}


def canonical(value) -> str:
    """JSON with sorted keys, no blanks and unescaped characters: equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def problems(value, schema: dict, path: str = "$") -> list[str]:
    """What keeps a value from fitting a schema.

    Known rules: ``type``, ``enum``, ``minimum``, ``maximum``, ``properties``, ``required``,
    ``additionalProperties: false`` and ``items``.  A reference to another call fits anywhere.
    """
    if isinstance(value, dict) and set(value) == {"$ref"}:
        return []
    kind = schema.get("type")
    if kind is not None:
        fits = isinstance(value, TYPES.get(kind, object)) and (kind == "boolean" or not isinstance(value, bool))
        if kind == "integer" and isinstance(value, float):
            fits = value.is_integer()
        if not fits:
            return [f"{path}: not of type {kind}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{path}: not an allowed value")
    if isinstance(value, (int, float)) and not schema.get("minimum", -math.inf) <= value <= schema.get("maximum", math.inf):
        found.append(f"{path}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{path}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in known:
                found += problems(value[k], known[k], f"{path}.{k}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{path}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            found += problems(item, schema["items"], f"{path}[{i}]")
    return found


def _write(ids: pa.Array, names: pa.Array, arguments: pa.Array, schemas: pa.Array, results: pa.Array) -> pa.Array:
    out = []
    for call_id, name, text, schema, result in zip(*(c.to_pylist() for c in (ids, names, arguments, schemas, results))):
        try:
            given = json.loads(text or "{}", parse_constant=lambda c: None)
            errors = ["unknown tool"] if schema is None else problems(given, json.loads(schema))
        except (ValueError, RecursionError):
            given, errors = text, ["$: not JSON"]
        record = canonical({"id": call_id, "name": name, "arguments": given, "result": result})
        out.append({"errors": errors, "record": record})
    return pa.array(out, pa.struct([("errors", pa.list_(pa.string())), ("record", pa.string())]))


def call_levels(calls: DataFrame) -> DataFrame:
    """``level`` of every call: 0 if it builds on no other, else one more than the highest it builds on.

    Calls on a circle of references, and those that build on them, have a null level.
    References to calls that do not exist are ignored.  Takes as many rounds as the longest
    chain of references has steps; each works on the references that are still open.
    """
    keys = materialize(calls.select(*KEY).distinct())
    refs = calls.select(*KEY, F.explode(F.array_distinct(F.regexp_extract_all(
        "arguments", F.lit(r'"\$ref"\s*:\s*"([^"\\]*)"'), F.lit(1)))).alias("ref"))
    target = keys.select("conv_id", F.col("call_id").alias("ref"))
    waiting = materialize(refs.join(target, ["conv_id", "ref"], "left_semi"))
    placed = fresh = keys.join(waiting, KEY, "left_anti").withColumn("level", F.lit(0))
    level = 0
    while True:
        level += 1
        done = fresh.select("conv_id", F.col("call_id").alias("ref"))
        still = materialize(waiting.join(done, ["conv_id", "ref"], "left_anti"))
        fresh = materialize(waiting.select(*KEY).distinct().join(still, KEY, "left_anti").withColumn("level", F.lit(level)))
        if fresh.isEmpty():
            return placed.union(still.select(*KEY, F.lit(None).cast("int").alias("level")).distinct())
        placed, waiting = placed.union(fresh), still


def link(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and one per result that is linked with no call.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON text), ``results`` has
    ``conv_id, turn, call_id, content`` and ``tools`` has ``name, schema`` (JSON text).  Of calls
    or results that share an id within a conversation, the earliest is linked; the later ones
    and rows without conversation or call id are returned by themselves.  Other columns are ignored,
    and empty tables are allowed.

    Returns ``conv_id``, ``level``, ``turn``, ``call_id``, ``status`` (``ok``, ``invalid``,
    ``no_result``, ``circular``, ``no_call``, ``repeated_id`` or ``no_id``), ``errors`` and ``record``, the
    canonical JSON.  Within a conversation, ``level, turn, call_id`` is an order in which references
    of linked calls point backwards; rows that are not linked have no level.
    """
    has_id = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()

    def earliest(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
        """The first row of each id, and all others with the reason why they are not linked."""
        numbered = materialize(rows.select(*KEY, "turn", *columns, F.monotonically_increasing_id().alias("row")))
        first = F.min(F.struct("turn", *columns, "row")).alias("first")
        chosen = materialize(numbered.where(has_id).groupBy(*KEY).agg(first).select(*KEY, "first.*"))
        others = numbered.join(chosen.select("row"), "row", "left_anti")
        return chosen.drop("row"), others.drop("row").withColumn("apart", F.when(has_id, "repeated_id").otherwise("no_id"))

    asked, more_asked = earliest(calls, "name", "arguments")
    answered, more_answered = (
        rows.withColumnRenamed("turn", "answer_turn").withColumn("answered", F.lit(True)) for rows in earliest(results, "content")
    )
    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    linked = (
        asked.withColumn("asked", F.lit(True)).join(answered, KEY, "full")
        .join(call_levels(asked), KEY, "left")
        .unionByName(more_asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
        .unionByName(more_answered, allowMissingColumns=True)
        .join(schemas, "name", "left")
        .withColumn("out", F.arrow_udf(_write, "errors array<string>, record string")("call_id", "name", "arguments", "schema", "content"))
    )
    status = (
        F.when(F.col("apart").isNotNull(), F.col("apart")).when(F.col("asked").isNull(), "no_call").when(F.col("level").isNull(), "circular")
        .when(F.size("out.errors") > 0, "invalid").when(F.col("answered").isNull(), "no_result").otherwise("ok")
    )
    return linked.select(
        "conv_id", "level", F.coalesce("turn", "answer_turn").alias("turn"), "call_id", status.alias("status"),
        F.when(F.col("asked").isNotNull(), F.col("out.errors")).alias("errors"), "out.record",
    )
