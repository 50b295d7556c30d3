"""Format conversations with tool calls as canonical JSON, using only built-in functions.

A message is a row with ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, a
list of ``id``, ``name``, ``arguments`` (JSON text) and ``depends_on`` (ids of calls whose results it
needs). A message with role ``tool`` is the result of the call referenced by its ``tool_call_id``.
Results are logged in completion order, so they are joined to calls by id and restored to causal order.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.json_values import to_lossless_json, with_parsed_body
from tillhouse.llm.json_schema import find_schema_violations
from tillhouse.llm.tables import create_literal_df, store
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.running import OrderedGroups, sum_before

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

# Sort order for messages with the same turn number. Other roles sort last.
ROLES = ("system", "user", "assistant", "tool")

_SORT_COLUMNS = ("place", "step", "logged")


def create_tools_df(spark: SparkSession, schemas: Mapping[str, dict]) -> DataFrame:
    """Create a small DataFrame of ``name`` and ``parameters`` from JSON Schemas keyed by tool name."""
    rows = [(name, json.dumps(schema)) for name, schema in schemas.items()]
    return create_literal_df(spark, rows, "name string, parameters string")


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link tool calls to their results and return one row per message, call and result.

    The output columns are ``conv_id``, ``position``, ``type``, ``json`` and ``problems``. Each message
    is followed by its calls in dependency order, and each call by its result. JSON keys are sorted and
    whitespace is removed, so equal values serialise identically. Numbers are never rounded: an object
    containing an exponent or a number of over 38 digits keeps its numbers as written.
    Invalid items are retained, with their validation errors listed in ``problems``:

    - calls: ``unknown_tool``, ``bad_arguments`` (not a JSON object), any violations of the tool's
      ``parameters`` schema (see ``json_schema``), ``no_result``, ``repeated_id`` (an earlier call has
      the same id), ``cycle`` (in or downstream of a dependency cycle; such calls sort last),
      ``unmet_dependency`` (depends on a call that is missing or in a later message);
    - results: ``no_call`` (the result keeps its logged position), ``repeated_result``;
    - other messages: ``unknown_role``.

    Identical rows are deduplicated. Null text is treated as empty, null turns sort last, and rows with
    a null ``conv_id`` form one conversation. Ties on turn are broken by ``ROLES``, then by content hash.
    The two tool columns are optional. If a tool has several schemas, the lexicographic maximum is used.
    Text is never truncated, other columns are ignored, and empty input produces empty output.
    """
    return union_all(_assign_positions(_build_items(messages, tools))).drop(
        "conversation"
    )


def format_conversations(
    messages: DataFrame, tools: DataFrame, part_items: int = 1000
) -> DataFrame:
    """Aggregate ``link_tool_calls`` items into a JSON array per conversation, with counts and problems.

    Conversations with more than ``part_items`` items are split across rows, numbered by ``part``.
    """
    part = F.floor(F.col("position") / part_items).alias("part")
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    problems = F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems"))))

    def aggregate_items(items: DataFrame) -> DataFrame:
        # Group by the partition key used to assign positions so that Spark can avoid another shuffle.
        return items.groupBy("conversation", "conv_id", part).agg(
            F.count("*").alias("n_items"),
            F.count_if(F.col("type") == "tool_call").alias("n_calls"),
            (F.size(problems) == 0).alias("valid"),
            F.array_join(problems, "; ").alias("problems"),
            F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias(
                "json"
            ),
        )

    return union_all(
        map(aggregate_items, _assign_positions(_build_items(messages, tools)))
    ).drop("conversation")


def _build_items(messages: DataFrame, tools: DataFrame) -> DataFrame:
    messages = store(_with_sort_key(messages), "messages")
    calls = messages.select(
        "conv_id", "place", F.posexplode(_sort_calls_topologically(F.col("tool_calls")))
    )
    calls = calls.select(
        "conv_id",
        "place",
        (F.col("pos") + 1).alias("step"),
        "col.*",
        _call_join_key("col.id"),
    )
    results = messages.where("role = 'tool'").select(
        "conv_id", "place", "text", "tool_call_id", _call_join_key("tool_call_id")
    )

    first_calls = calls.groupBy("key").agg(
        F.min(F.struct("place", "step", "name")).alias("call")
    )
    first_results = results.groupBy("key").agg(F.min("place").alias("result"))
    links = first_calls.dropna(subset="key").join(
        first_results.hint("shuffle_hash"), "key", "left"
    )
    links = store(links, "call-links").hint("shuffle_hash")

    tool_items = store(_build_tool_call_items(calls, links, tools), "calls"), store(
        _build_tool_result_items(results, links), "results"
    )
    return union_all([_build_message_items(messages), *tool_items]).withColumn(
        "conversation", F.to_json(F.struct("conv_id"))
    )


def _assign_positions(items: DataFrame) -> list[DataFrame]:
    """Number the items in each conversation, returning any hot-key conversations as a separate DataFrame."""
    groups = OrderedGroups.measure(items, "conversation", _SORT_COLUMNS)
    regular_items = items.where(~groups.hot.holds_row()) if groups.hot else items
    window = Window.partitionBy("conversation").orderBy(*_SORT_COLUMNS)
    numbered_dfs = [regular_items.withColumn("before", F.row_number().over(window) - 1)]
    if groups.hot:
        numbered_dfs.append(
            groups.with_running(
                items.where(groups.hot.holds_row()), before=sum_before(F.lit(1))
            )
        )
    columns = (
        "conversation",
        "conv_id",
        "coalesce(before, 0L) AS position",
        "type",
        "json",
        "problems",
    )
    return [df.selectExpr(*columns) for df in numbered_dfs]


def _with_sort_key(messages: DataFrame) -> DataFrame:
    def column_or_null(name: str, kind: str) -> Column:
        return F.col(name) if name in messages.columns else F.lit(None).cast(kind)

    calls = F.transform(
        F.array_compact(column_or_null("tool_calls", TOOL_CALLS_TYPE)),
        lambda call: F.struct(
            call["id"],
            call["name"],
            call["arguments"],
            F.array_compact(call["depends_on"]),
        ),
    )
    normalized = messages.select(
        "conv_id",
        F.col("turn").cast("long"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
        calls.cast(TOOL_CALLS_TYPE).alias("tool_calls"),
        column_or_null("tool_call_id", "string").alias("tool_call_id"),
    )
    sort_key = F.struct(
        F.col("turn").isNull().alias("last"),
        "turn",
        (
            -F.array_position(
                F.lit(list(reversed(ROLES))), F.coalesce("role", F.lit(""))
            )
        ).alias("role"),
        F.xxhash64(F.to_json(F.struct(*normalized.columns))).alias("content"),
    )
    return normalized.distinct().withColumn("place", sort_key)


def _call_join_key(call_id_col: str) -> Column:
    return F.when(
        F.col(call_id_col).isNotNull(),
        F.struct("conv_id", F.col(call_id_col).alias("id")),
    ).alias("key")


def _sort_calls_topologically(calls: Column) -> Column:
    """Sort a message's calls topologically with Kahn's algorithm, breaking ties by input order."""

    def make_state(done: Column, waiting: Column) -> Column:
        return F.struct(done.alias("done"), waiting.alias("waiting"))

    def append_ready_calls(acc: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.arrays_overlap(
                call["depends_on"], acc["waiting"]["id"]
            ).eqNullSafe(True)

        ready = F.filter(acc["waiting"], lambda call: ~is_blocked(call))
        return make_state(
            F.concat(acc["done"], ready), F.filter(acc["waiting"], is_blocked)
        )

    def with_stuck_flag(call_array: Column, is_stuck: bool) -> Column:
        return F.transform(
            call_array, lambda call: call.withField("stuck", F.lit(is_stuck))
        )

    def finish(acc: Column) -> Column:
        return F.concat(
            with_stuck_flag(acc["done"], False), with_stuck_flag(acc["waiting"], True)
        )

    return F.aggregate(
        calls, make_state(F.slice(calls, 1, 0), calls), append_ready_calls, finish
    )


def _build_item_columns(kind: str, problems: Column, **fields: Column) -> list[Column]:
    """Build an item's output columns from JSON-encoded ``fields``, omitting null fields."""
    fields["type"] = F.lit(f'"{kind}"')
    members = (F.concat(F.lit(f'"{name}":'), fields[name]) for name in sorted(fields))
    item_json = F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
    return [
        F.col("conv_id"),
        F.lit(kind).alias("type"),
        item_json.alias("json"),
        problems.alias("problems"),
    ]


def _collect_problem_names(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _build_message_items(messages: DataFrame) -> DataFrame:
    role = F.col("role")
    problems = _collect_problem_names(unknown_role=~role.isin(*ROLES).eqNullSafe(True))
    item_columns = _build_item_columns(
        "message",
        problems,
        role=_to_json_string("role"),
        content=_to_json_string("text"),
    )
    return messages.where(~role.eqNullSafe("tool")).select("place", *item_columns)


def _build_tool_call_items(
    calls: DataFrame, links: DataFrame, tools: DataFrame
) -> DataFrame:
    row_key = F.struct("conv_id", "place", "step").alias("which")
    dependencies = calls.select(
        "conv_id", "place", row_key, F.explode("depends_on").alias("needed")
    )
    unmet = lookup_join(
        dependencies.select("*", _call_join_key("needed")), links, "key"
    ).where("call IS NULL OR call.place > place")
    unmet = unmet.select("which", F.lit(True).alias("unmet")).distinct()
    schemas = with_parsed_body(
        tools.groupBy("name").agg(F.max("parameters").alias("body"))
    )
    calls = lookup_join(calls.select("*", row_key), links, "key").join(
        unmet, "which", "left"
    )
    calls = lookup_join(calls, schemas.selectExpr("name", "doc AS schema"), "name")
    calls = with_parsed_body(calls.withColumnRenamed("arguments", "body"))

    doc, schema = F.col("doc"), F.col("schema")
    is_first_with_id = (F.col("place") == F.col("call.place")) & (
        F.col("step") == F.col("call.step")
    )
    problems = _collect_problem_names(
        unknown_tool=schema.isNull(),
        bad_arguments=doc.isNull(),
        no_result=F.col("result").isNull(),
        repeated_id=~is_first_with_id,
        cycle=F.col("stuck"),
        unmet_dependency=F.col("unmet"),
    )
    violations = F.when(
        doc.isNotNull() & schema.isNotNull(), find_schema_violations(doc, schema)
    ).otherwise(F.array())
    depends_on_json = F.when(
        F.size("depends_on") > 0,
        F.to_json(F.sort_array(F.array_distinct("depends_on"))),
    )
    fields = {
        "id": _to_json_string("id"),
        "name": _to_json_string("name"),
        "arguments": _body_as_json(),
        "depends_on": depends_on_json,
    }
    return calls.select(
        "place",
        "step",
        *_build_item_columns("tool_call", F.concat(problems, violations), **fields),
    )


def _build_tool_result_items(results: DataFrame, links: DataFrame) -> DataFrame:
    results = with_parsed_body(
        lookup_join(results, links, "key").withColumnRenamed("text", "body")
    )
    problems = _collect_problem_names(
        no_call=F.col("call").isNull(),
        repeated_result=F.col("place") != F.col("result"),
    )
    fields = {
        "id": _to_json_string("tool_call_id"),
        "name": _to_json_string("call.name"),
        "content": _body_as_json(),
    }
    return results.select(
        F.coalesce("call.place", "place").alias("place"),
        "call.step",
        F.col("place").alias("logged"),
        *_build_item_columns("tool_result", problems, **fields),
    )


def _body_as_json() -> Column:
    return F.when(
        F.col("doc").isNotNull(), to_lossless_json("doc", lambda doc: doc)
    ).otherwise(_to_json_string("body"))


def _to_json_string(col_name: str) -> Column:
    """Encode a column as a JSON string. ``to_json`` rejects bare strings, so wrap it in an array."""
    return F.when(
        F.col(col_name).isNotNull(), F.btrim(F.to_json(F.array(col_name)), F.lit("[]"))
    )
