"""Parse change data capture (CDC) feeds in the Maxwell (single-row) and Canal (multi-row) formats.

Both are normalized to one *changed row* schema: ``seq`` and ``pos`` (its position in the feed),
``arrived_at``, ``table_name``, ``op`` (the change type as sent), ``row_id`` and ``data``.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.json_values import (
    get_array_elements,
    evaluate_once,
    to_lossless_json,
    has_fields,
    integer_at,
    is_object,
    may_contain_any,
    text_at,
    get_typed_field,
    get_json_value,
    with_parsed_body,
)
from tillhouse.functions.times import instant_literal
from tillhouse.operators.keyed import first_per_key
from tillhouse.operators.messages import to_messages, to_rejects

MAXWELL = "maxwell"
CANAL = "canal"

# The relevant change types, as named by each feed.
INSERT_OPS = {MAXWELL: "insert", CANAL: "INSERT"}
UPDATE = "update"
DELETE = "delete"
ROW_OPS = ("insert", "bootstrap-insert", UPDATE, DELETE)

# Source tables routed from the Maxwell feed.
ORDER_TABLES = ("order_info", "order_detail")
DIMENSION_TABLES = (
    "base_province",
    "user_info",
    "sku_info",
    "base_trademark",
    "base_category3",
    "spu_info",
)
ROUTED_PREFIX = "ods_"

_POSITION_COLUMNS = ("seq", "pos", "arrived_at")
_CHANGED_ROW_COLUMNS = (*_POSITION_COLUMNS, "table_name", "op", "row_id", "data")


def filter_feed(db_changes: DataFrame, feed: str) -> DataFrame:
    """Return the messages from one feed."""
    return db_changes.where(F.col("topic") == feed).drop("topic")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``seq``, keeping the earliest arrival, since messages can be redelivered."""
    return first_per_key(messages, ["seq"], ["arrived_at"])


def get_offsets_at(messages: DataFrame, timestamp: datetime) -> dict[int, int]:
    """Return the highest ``seq`` that arrived before ``timestamp`` in each partition of a feed."""
    earlier_messages = messages.where(F.col("arrived_at") < instant_literal(timestamp))
    return dict(earlier_messages.groupBy("partition_no").agg(F.max("seq")).collect())


def filter_after_offsets(messages: DataFrame, offsets: Mapping[int, int]) -> DataFrame:
    """Return the messages after their partition's offset. Partitions without one are kept in full."""
    if not offsets:
        return messages
    offset_map = F.map_from_arrays(F.lit(list(offsets)), F.lit(list(offsets.values())))
    offset = F.try_element_at(offset_map, F.col("partition_no"))
    return messages.where(offset.isNull() | (F.col("seq") > offset))


def parse_envelopes(messages: DataFrame, *tables: str) -> DataFrame:
    """Add ``table_name``, ``op`` and ``data``, and set ``reason`` if the body cannot be parsed.

    If ``tables`` are given, only their messages are kept, and a prefilter avoids parsing most others.
    """
    if tables:
        candidates = parse_envelopes(messages.where(may_contain_any(*tables)))
        return candidates.where(F.col("table_name").isin(*tables))
    return evaluate_once(
        with_parsed_body(messages),
        table_name=text_at("doc.table"),
        op=text_at("doc.type"),
        data=get_json_value("doc.data"),
        reason=F.when(F.col("doc").isNull(), "bad_json"),
    ).drop("doc")


def extract_envelope_rows(
    envelopes: DataFrame, feed: str, *extra_columns: str
) -> DataFrame:
    """Extract changed rows from parsed envelopes in the format of ``feed``, keeping ``extra_columns``."""
    with_table = envelopes.where(F.col("table_name") != "")
    if feed == CANAL:
        elements = F.posexplode(get_array_elements("data")).alias("pos", "data")
        df = with_table.select(
            "seq", "arrived_at", "table_name", "op", *extra_columns, elements
        ).where(is_object("data"))
    else:
        df = with_table.where(has_fields("data")).withColumn("pos", F.lit(0))
    row_id = F.when(F.col("table_name") == "base_trademark", integer_at("data.tm_id"))
    return evaluate_once(df, row_id=row_id.otherwise(integer_at("data.id"))).select(
        *_CHANGED_ROW_COLUMNS, *extra_columns
    )


def get_empty_message_rejects(envelopes: DataFrame, table: str) -> DataFrame:
    """Return quarantine records for a table's Maxwell messages that contain no row data.

    The body is omitted, since the row's previous values can contain PII.
    """
    empty_messages = envelopes.where(
        (F.col("table_name") == table) & ~has_fields("data")
    )
    return to_rejects(
        empty_messages.select(
            "seq", "arrived_at", "op", F.lit("no_data").alias("reason")
        ),
        "seq",
    )


def get_changed_rows(db_changes: DataFrame, feed: str, *tables: str) -> DataFrame:
    """Return the changed rows from one feed, optionally limited to ``tables``."""
    return extract_envelope_rows(
        parse_envelopes(filter_feed(db_changes, feed), *tables), feed
    )


def get_inserted_rows(db_changes: DataFrame, feed: str, *tables: str) -> DataFrame:
    """Return the changed rows that are inserts."""
    return get_changed_rows(db_changes, feed, *tables).where(
        F.col("op") == INSERT_OPS[feed]
    )


def parse_typed_rows(changes: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Parse one table's changed rows using ``schema``. Unparseable values become null.

    The first field of ``schema`` is the table's key. Rows without a valid key are kept, with
    ``reason`` set, so that a job can quarantine them.
    """
    key_field, *value_fields = schema
    return changes.where(F.col("table_name") == table).select(
        F.col("row_id").alias(key_field.name),
        *(get_typed_field("data", field) for field in value_fields),
        *_POSITION_COLUMNS,
        "op",
        F.when(F.col("row_id").isNull(), "no_id").alias("reason"),
    )


def parse_keyed_rows(changes: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Like ``parse_typed_rows``, but drop rows with a null key."""
    return parse_typed_rows(
        changes.where(F.col("row_id").isNotNull()), table, schema
    ).drop("reason")


def get_first_inserts(
    db_changes: DataFrame, feed: str, table: str, schema: StructType
) -> DataFrame:
    """Return the first insert for each key of a table, ignoring retries."""
    inserts = parse_keyed_rows(
        get_inserted_rows(db_changes, feed, table), table, schema
    )
    return first_per_key(inserts, schema.names[:1], ["seq", "pos"])


def route_changes(envelopes: DataFrame, feed: str) -> DataFrame:
    """Route changed rows to ``ods_<table>`` topics, one message per row.

    For Maxwell, order inserts and all dimension changes are routed. For Canal, inserts into
    any table are routed.
    """
    table = F.col("table_name")
    should_route = F.col("op") == INSERT_OPS[feed]
    if feed == MAXWELL:
        should_route = (should_route & table.isin(*ORDER_TABLES)) | table.isin(
            *DIMENSION_TABLES
        )

    def extract_row(doc: Column) -> Column:
        if feed == CANAL:
            return F.get(F.try_variant_get(doc, "$.data", "array<variant>"), "pos")
        return F.try_variant_get(doc, "$.data", "variant")

    return to_messages(
        extract_envelope_rows(envelopes, feed, "body").where(should_route),
        topic=F.concat(F.lit(ROUTED_PREFIX), table),
        key=F.col("row_id"),
        body=to_lossless_json("data", extract_row),
    )


def parse_routed_rows(messages: DataFrame) -> DataFrame:
    """Parse the messages produced by ``route_changes`` back into changed rows."""
    return messages.withColumns(
        {
            "table_name": F.substr("topic", F.lit(len(ROUTED_PREFIX) + 1)),
            "row_id": F.col("key").cast("long"),
            "data": F.parse_json("body"),
        }
    ).select(*_CHANGED_ROW_COLUMNS)


def decode_and_validate(
    messages: DataFrame, table: str, schema: StructType, time_column: str
) -> DataFrame:
    """Decode a table's Maxwell messages, setting ``reason`` on invalid ones.

    Unparseable messages are included, since they may belong to the table. A valid row needs a
    non-null key and ``time_column``. ``op`` and the schema fields are populated only for valid rows.
    """
    envelopes = parse_envelopes(messages)
    candidates = envelopes.where(
        F.col("reason").isNotNull() | (F.col("table_name") == table)
    )
    row = F.col("row")
    fields = F.struct("op", *(get_typed_field("data", field) for field in schema))
    reason = F.coalesce(
        "reason",
        F.when(~has_fields("data"), "no_data")
        .when(row[schema.names[0]].isNull(), "no_id")
        .when(row[time_column].isNull(), "no_time"),
    )
    return (
        evaluate_once(candidates, row=fields)
        .withColumn("reason", reason)
        .withColumn("row", F.when(F.col("reason").isNull(), row))
        .select("seq", "arrived_at", "body", "reason", "row.*")
    )


def field_count(json_column: str) -> Column:
    """Return the number of top-level fields in a JSON object."""
    return F.size(F.json_object_keys(json_column))
