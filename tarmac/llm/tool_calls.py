"""Linking tool calls with their results, in an order that respects their dependencies."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import work_root

#: Python types of the type names in a schema; booleans aren't numbers.
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}

#: An argument ``{"$result": "<call_id>"}`` stands for the result of another call of the conversation.
REFERENCE = "$result"


#: What a schema may say of a value: a type's name, the fields of an object, ``[items]`` of an array, or a tuple of allowed values.
Kind = str | Mapping[str, "Kind"] | list["Kind"] | tuple


def misfit(value: object, kind: Kind, place: str) -> str | None:
    """Why ``value``, found at ``place``, isn't of ``kind``, or None.  A reference to a result fits any kind."""
    if isinstance(value, dict) and list(value) == [REFERENCE]:
        return None
    if isinstance(kind, tuple):
        return None if any(value == k and type(value) is type(k) for k in kind) else f"{place} is none of the allowed values"
    name = {list: "array"}.get(type(kind), "object") if not isinstance(kind, str) else kind.rstrip("?")
    if not isinstance(value, TYPES[name]) or isinstance(value, bool) and name != "boolean":
        return f"{place} is no {name}"
    if isinstance(kind, list):
        return next((p for i, v in enumerate(value) if (p := misfit(v, kind[0], f"{place}[{i}]"))), None)
    return None if isinstance(kind, str) else problem_with(value, kind, f"{place}.")


def problem_with(arguments: object, schema: Mapping[str, Kind] | None, place: str = "") -> str | None:
    """Why ``arguments`` don't fit ``schema``, or None.

    A schema gives each argument's kind.  A question mark after a type's name, or after the argument's own, makes it optional.
    """
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are no object"
    known = {name.rstrip("?"): (kind, name.endswith("?") or isinstance(kind, str) and kind.endswith("?"))
             for name, kind in schema.items()}
    for name, (kind, optional) in sorted(known.items()):
        if name in arguments:
            if problem := misfit(arguments[name], kind, place + name):
                return problem
        elif not optional:
            return f"{place}{name} is missing"
    extra = sorted(set(arguments) - set(known))
    return f"{place}{extra[0]} is unknown" if extra else None


def no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def canonical(value: object) -> str:
    """JSON with sorted keys and without spaces, so equal values give equal texts; half a character becomes U+FFFD.

    Numbers beyond a double's range are an error, as JSON has no name for them.
    """
    text = json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"), allow_nan=False)
    return re.sub("[\ud800-\udfff]", "\ufffd", text)


def call_depths(needs: DataFrame) -> DataFrame:
    """``(conv_id, call_id, depth)`` from ``needs(conv_id, call_id, needed_id)``, a row for each call and what it needs.

    ``needed_id`` is null for calls that need nothing.  A call's depth is one more than the greatest depth of what
    it needs.  Each pass settles the next depth for all conversations; calls in or behind a cycle get no row.
    """
    work_root(needs.sparkSession)
    open_calls, depth = needs.distinct().checkpoint(), 0
    settled = open_calls.where("false").select("conv_id", "call_id", F.lit(0).alias("depth"))
    while True:
        ready = (open_calls.groupBy("conv_id", "call_id").agg(F.count("needed_id").alias("n")).where("n = 0")
                 .select("conv_id", "call_id").checkpoint())
        if ready.isEmpty():
            return settled
        settled = settled.unionByName(ready.withColumn("depth", F.lit(depth)))
        done = ready.withColumnRenamed("call_id", "needed_id").withColumn("done", F.lit(True))
        open_calls = (open_calls.join(ready, ["conv_id", "call_id"], "left_anti")
                      .join(done, ["conv_id", "needed_id"], "left")
                      .select("conv_id", "call_id", F.when(F.col("done").isNull(), F.col("needed_id")).alias("needed_id"))
                      .distinct().checkpoint())
        depth += 1


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, Kind]]) -> DataFrame:
    """One row for each tool call, and for each result without a call, in an order in which the calls could run.

    ``calls(conv_id, turn, call_id, name, arguments)`` and ``results(conv_id, turn, call_id, content)`` are joined by
    conversation and identifier; ``arguments`` is JSON text.  Returns ``conv_id, depth, turn, call_id, name, status,
    problem, message``, sorted by the first four.  ``depth`` counts the calls that must run one after another before this
    one.  ``status``: linked, unanswered, cyclic (the call waits for itself) or orphan (a result without call).
    ``problem`` says why the arguments don't fit the tool's schema.  ``message`` is canonical JSON with the call and result.
    Where an identifier repeats, its first turn counts.  Null identifiers are left out; references to calls that
    don't exist count as no dependency.
    """
    keys = ["conv_id", "call_id"]
    first_calls = (calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*keys)
                   .agg(F.min(F.struct("turn", "name", "arguments")).alias("c")).select(*keys, "c.*"))
    first_results = (results.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*keys)
                     .agg(F.min(F.struct("turn", "content")).alias("r"))
                     .select(*keys, F.col("r.turn").alias("result_turn"), F.col("r.content").alias("content")))
    reference = rf'"\{REFERENCE}"\s*:\s*"([^"]+)"'
    named = first_calls.select(*keys, F.explode_outer(F.regexp_extract_all("arguments", F.lit(reference), 1)).alias("needed_id"))
    known = first_calls.select("conv_id", F.col("call_id").alias("needed_id"), F.lit(True).alias("known"))
    needs = (named.join(known, ["conv_id", "needed_id"], "left")
             .select(*keys, F.when(F.col("known"), F.col("needed_id")).alias("needed_id")))

    @F.pandas_udf("problem string, message string")
    def checked(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for call_id, name, arguments, content, is_call in rows.itertuples(index=False):
            message, problem = {"id": call_id, "result": content}, None
            if is_call:
                try:
                    value = json.loads(arguments or "{}", parse_constant=no_number)
                    problem = problem_with(value, schemas.get(name))
                    canonical(value)
                except (ValueError, RecursionError):
                    value, problem = arguments, "arguments are no JSON"
                message |= {"name": name, "arguments": value}
            out.append((problem, canonical(message)))
        return pd.DataFrame(out, columns=["problem", "message"])

    is_call = F.col("turn").isNotNull()
    status = (F.when(~is_call, "orphan").when(F.col("depth").isNull(), "cyclic")
              .when(F.col("result_turn").isNull(), "unanswered").otherwise("linked"))
    return (first_calls.join(call_depths(needs), keys, "left").join(first_results, keys, "full")
            .select(*keys, "depth", F.coalesce("turn", "result_turn").alias("turn"), "name", status.alias("status"),
                    checked(F.struct("call_id", "name", "arguments", "content", is_call.alias("is_call"))).alias("checked"))
            .select("conv_id", "depth", "turn", "call_id", "name", "status", "checked.*")
            .orderBy("conv_id", F.col("depth").asc_nulls_last(), "turn", "call_id"))
