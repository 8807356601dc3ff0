"""Chat messages with linked tool calls, as canonical JSON: no spaces, and the keys of every object in order.

Calls and results are joined by their identifier.  A call may use the result of
another: an argument that is the string ``$`` and the other call's id refers to
it, and such calls are ordered behind the ones they need.  Arguments are checked
against the tools' schemas.  Everything runs as joins and built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage

REFERENCE = r'"\$([^"\\]+)"'
# Schema types and the types that Spark gives to parsed JSON values.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}
_KEY = ["conv_id", "call_id"]


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 for calls that need no other, else one more than the last call needed.

    Calls that need each other in a circle, or one that is in a circle, have
    level NULL.  References to calls that do not exist are not waited for.

    Every round, a call that waits for one with a single need of its own waits
    for that need instead, at the summed distance.  So the rounds grow with the
    logarithm of a chain; only calls that wait for several others take turns.
    """
    needs = calls.select(*_KEY, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("needed"))
    known = calls.select("conv_id", F.col("call_id").alias("needed"))
    needs = needs.join(known, ["conv_id", "needed"], "left_semi").distinct()
    # ``level`` is the least that a call can have by what is known; ``needs`` holds the calls it still waits for.
    state = cut_lineage(needs.groupBy(*_KEY).agg(F.lit(0).cast("long").alias("level"), F.collect_list(F.struct("needed", F.lit(1).cast("long").alias("distance"))).alias("needs")))
    deepest = state.count()
    moving = deepest > 0
    while moving:
        targets = state.select("conv_id", F.col("call_id").alias("needed"), F.col("level").alias("reached"), F.col("needs").alias("further"))
        steps = state.select(*_KEY, "level", F.explode_outer("needs").alias("need")).select(*_KEY, "level", "need.*").join(targets, ["conv_id", "needed"], "left")
        onward = F.struct(F.col("further")[0]["needed"].alias("needed"), (F.col("further")[0]["distance"] + F.col("distance")).alias("distance"))
        ahead = F.when(F.size("further") == 1, onward).when(F.size("further") > 1, F.struct("needed", "distance"))
        least = F.greatest("level", F.coalesce("reached", F.lit(0)) + F.col("distance"))
        moves = F.col("needed").isNotNull() & (F.coalesce(F.size("further"), F.lit(0)) <= 1)
        moved = steps.select(*_KEY, least.alias("level"), ahead.alias("ahead"), moves.alias("moves")).groupBy(*_KEY, F.col("ahead.needed").alias("needed")).agg(
            F.max("level").alias("level"), F.max("ahead.distance").alias("distance"), F.max("moves").alias("moves"))
        left = F.collect_list(F.when(F.col("needed").isNotNull(), F.struct("needed", "distance")))
        moved = moved.groupBy(*_KEY).agg(F.max("level").alias("level"), left.alias("needs"), F.max("moves").alias("moves"))
        # No call stands behind more calls than there are, unless it needs itself.
        state = cut_lineage(moved.withColumn("needs", F.when(F.col("level") <= deepest, F.col("needs")).otherwise(F.array())))
        moving = not state.filter("moves and size(needs) > 0").isEmpty()
    level = F.when((F.size("needs") == 0) & (F.col("level") <= deepest), F.col("level").cast("int"))
    return calls.select(*_KEY).join(state.select(*_KEY, level.alias("level"), F.lit(True).alias("waited")), _KEY, "left").select(*_KEY, F.when(F.col("waited"), F.col("level")).otherwise(0).alias("level"))


def argument_problems(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``conv_id, call_id, problems`` for calls whose arguments break their tool's schema.

    ``schemas`` has one row per parameter: ``tool, parameter, type, required``.
    References to other results are of any type.  JSON null counts as missing.
    """
    parsed = calls.select(*_KEY, "name", F.from_json("arguments", "map<string,variant>").alias("given"))
    tools = schemas.groupBy(F.col("tool").alias("name")).agg(F.map_from_entries(F.collect_set(F.struct("parameter", F.struct("type", "required")))).alias("wanted"))
    checked = parsed.join(tools, "name", "left")
    given = F.filter(F.map_entries(F.coalesce("given", F.create_map().cast("map<string,variant>"))), lambda e: ~F.is_variant_null(e["value"]))
    types = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    wrong = F.transform(F.filter(given, lambda e: F.map_contains_key("wanted", e["key"]) & ~F.regexp_like(F.schema_of_variant(e["value"]), F.concat(F.lit("^("), F.try_element_at(types, F.try_element_at("wanted", e["key"])["type"]), F.lit(")$"))) & ~F.coalesce(F.startswith(F.try_variant_get(e["value"], "$", "string"), F.lit("$")), F.lit(False))), lambda e: F.concat(F.lit("wrong type: "), e["key"]))
    unknown = F.transform(F.filter(given, lambda e: ~F.map_contains_key("wanted", e["key"])), lambda e: F.concat(F.lit("unknown argument: "), e["key"]))
    names = F.transform(given, lambda e: e["key"])
    missing = F.transform(F.filter(F.map_entries("wanted"), lambda e: e["value"]["required"] & ~F.array_contains(names, e["key"])), lambda e: F.concat(F.lit("missing argument: "), e["key"]))
    problems = F.when(F.col("wanted").isNull(), F.array(F.lit("unknown tool"))).when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(F.array_sort(F.concat(wrong, unknown, missing)))
    return checked.select(*_KEY, problems.alias("problems")).filter("size(problems) > 0")


def format_chat(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per message: ``conv_id, turn, level, part, role, message, problems``; the first four give the order.

    ``messages`` has ``conv_id, turn, role, text``; ``calls`` has ``conv_id,
    turn, call_id, name, arguments``; ``results`` has ``conv_id, turn, call_id,
    content``.  A call and its result stand at the call's turn, behind the calls
    that it needs (part 1 is the call, 2 the result).  Of several calls or
    results with one id the first counts.  Calls without a result, results
    without a call, circular references and broken arguments are kept and named
    in ``problems``; malformed arguments are serialised as a string.  Rows
    without a conversation or call id are dropped; NULL texts are empty.
    """
    calls = calls.filter("conv_id is not null and call_id is not null").groupBy(*_KEY).agg(F.min(F.struct("turn", "name", "arguments")).alias("c")).select(*_KEY, "c.*")
    results = results.filter("conv_id is not null and call_id is not null").groupBy(*_KEY).agg(F.min(F.struct(F.col("turn").alias("result_turn"), "content")).alias("r")).select(*_KEY, "r.*", F.lit(True).alias("answered"))
    calls = cut_lineage(calls.withColumn("called", F.lit(True)))
    linked = calls.join(results.hint("shuffle_hash"), _KEY, "full").join(call_levels(calls), _KEY, "left").join(argument_problems(calls, schemas), _KEY, "left")
    found = F.array_compact(F.array(
        F.when(F.col("called").isNull(), F.lit("result without call")), F.when(F.col("answered").isNull(), F.lit("call without result")),
        F.when(F.col("called") & F.col("level").isNull(), F.lit("circular reference"))))
    linked = linked.withColumn("problems", F.concat(found, F.coalesce("problems", F.array().cast("array<string>"))))
    arguments = F.coalesce(F.try_parse_json("arguments"), F.parse_json(F.to_json(F.struct(F.coalesce("arguments", F.lit("")).alias("raw")))))
    function = F.struct(arguments.alias("arguments"), F.coalesce("name", F.lit("")).alias("name"))
    call = F.to_json(F.struct(F.lit("assistant").alias("role"), F.array(F.struct(function.alias("function"), F.col("call_id").cast("string").alias("id"), F.lit("function").alias("type"))).alias("tool_calls")))
    answer = F.to_json(F.struct(F.coalesce("content", F.lit("")).alias("content"), F.lit("tool").alias("role"), F.col("call_id").cast("string").alias("tool_call_id")))
    parts = F.array_compact(F.array(
        F.when(F.col("called"), F.struct(F.lit(1).alias("part"), F.lit("assistant").alias("role"), call.alias("message"))),
        F.when(F.col("answered"), F.struct(F.lit(2).alias("part"), F.lit("tool").alias("role"), answer.alias("message")))))
    tools = linked.select("conv_id", F.coalesce("turn", "result_turn").alias("turn"), "level", F.explode(parts).alias("m"), "problems").select("conv_id", "turn", "level", "m.*", "problems")
    plain = F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"), F.coalesce("role", F.lit("user")).alias("role")))
    spoken = messages.filter("conv_id is not null").select("conv_id", "turn", F.lit(0).alias("level"), F.lit(0).alias("part"), "role", plain.alias("message"), F.array().cast("array<string>").alias("problems"))
    return spoken.unionByName(tools)
