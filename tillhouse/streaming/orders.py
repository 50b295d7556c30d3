"""Streaming stages that flag and enrich new orders and order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.people import UserLabels
from tillhouse.operators import lifecycle
from tillhouse.operators import orders as order_rules
from tillhouse.operators.allocation import with_numeric_quantity
from tillhouse.operators.changes import (
    MAXWELL,
    ROW_OPS,
    filter_feed,
    parse_keyed_rows,
    parse_envelopes,
    get_empty_message_rejects,
    extract_envelope_rows,
    parse_typed_rows,
)
from tillhouse.operators.dimensions import SKU, Dimensions
from tillhouse.operators.history import with_sku_as_of
from tillhouse.operators.hot_keys import HotKeys
from tillhouse.operators.joins import lookup_join, filter_referenced_rows, union_all
from tillhouse.operators.messages import to_rejects, decode, encode
from tillhouse.sources.tables import INITIAL_LOAD_BATCH_ID
from tillhouse.streaming.arrivals import deduplication_stage, first_arrival_stage
from tillhouse.streaming.progress import Progress
from tillhouse.streaming.runtime import MicroBatch, Stage, sink_stage
from tillhouse.warehouse import Warehouse

# Each value is both a stage name and the name of that stage's only output topic.
ORDER_TOPIC = "dwd_order_info"
LINE_TOPIC = "dwd_order_detail"

KEYLESS_ROWS = "keyless_rows"
LIFECYCLE = "order_lifecycle"


def load_user_status(order_history: DataFrame, warehouse: Warehouse) -> None:
    """Bootstrap the user status table with buyers from historical orders, unless already loaded."""
    buyers = order_rules.build_buyer_status(order_history).withColumn(
        "in_history", F.lit(True)
    )
    warehouse.live_user_status.append(buyers, INITIAL_LOAD_BATCH_ID)


def order_stage(
    orders: DataFrame,
    dimensions: Dimensions,
    labels: UserLabels,
    warehouse: Warehouse,
    progress: Progress,
) -> Stage:
    """Flag first orders, enrich with province and user, then index and publish the orders."""

    def process(batch: MicroBatch, batch_df: DataFrame) -> None:
        validated_df = batch_df.withColumn(
            "reason", F.when(F.col("create_time").isNull(), "no_time")
        )
        flagged_df = order_rules.with_time_parts(
            _flag_first_orders(
                batch_df, _read_prior_user_status(batch_df, warehouse, batch)
            )
        )
        batch_dims = dimensions.narrowed_to(batch_df)
        enriched_df = batch.keep(
            batch_dims.with_user(batch_dims.with_province(flagged_df), labels)
        )
        messages = encode(enriched_df, schemas.ENRICHED_ORDER, ORDER_TOPIC)
        batch.write(
            (warehouse.live_user_status.upsert, _get_new_buyers(enriched_df)),
            (warehouse.order_index.append, enriched_df),
            (warehouse.topics(ORDER_TOPIC).publish, messages),
            (warehouse.quarantine(ORDER_TOPIC).append, to_rejects(validated_df, "id")),
        )

    return first_arrival_stage(
        progress / ORDER_TOPIC, [only(orders, schemas.ORDER)], process
    )


def first_order_stage(
    orders: DataFrame, warehouse: Warehouse, progress: Progress
) -> Stage:
    """Flag first orders and record whether each order's user appears in the historical orders."""
    status_table = warehouse.live_user_status

    def process(batch: MicroBatch, batch_df: DataFrame) -> None:
        prior_buyers = _read_prior_user_status(batch_df, warehouse, batch)
        flagged_df = lookup_join(
            _flag_first_orders(batch_df, prior_buyers),
            prior_buyers.where("in_history"),
            "user_id",
        )
        flagged_df = batch.keep(flagged_df.fillna({"in_history": False}))
        batch.write(
            (status_table.upsert, _get_new_buyers(flagged_df)),
            (warehouse.flagged_orders.append, flagged_df),
        )

    dated_orders = only(order_rules.filter_dated(orders), schemas.FLAGGED_ORDER)
    return first_arrival_stage(progress / "first_orders", [dated_orders], process)


def line_stage(
    lines: DataFrame, dimensions: Dimensions, warehouse: Warehouse, progress: Progress
) -> Stage:
    """Enrich order lines with the product, brand and category current at each batch, then publish them."""

    def process(batch: MicroBatch, batch_df: DataFrame) -> None:
        # Spark splits a skewed partition only when it is very large and several times the size of the others.
        hot_skus = HotKeys.find(batch_df, "sku_id")
        enriched_df = dimensions.narrowed_to(batch_df).with_product(
            with_numeric_quantity(batch_df), hot_skus
        )
        messages = encode(enriched_df, schemas.ENRICHED_LINE, LINE_TOPIC)
        warehouse.topics(LINE_TOPIC).publish(messages, batch.id)

    return deduplication_stage(
        progress / LINE_TOPIC, only(lines, schemas.LINE), ["id"], process
    )


def line_brand_stage(
    changes: DataFrame, warehouse: Warehouse, progress: Progress
) -> Stage:
    """Upsert SKU changes and publish each order line with its SKU's brand as of the line's arrival.

    A single stage reads both SKU and line changes, which avoids a race condition between two
    independent stages.
    """
    sku_table = warehouse.dimension(SKU)
    lines = parse_keyed_rows(changes, "order_detail", schemas.LINE).withColumn(
        "once", F.col("id")
    )
    sku_versions = parse_keyed_rows(changes, SKU.source, SKU.source_schema).withColumn(
        "once", F.col("seq")
    )

    def process(
        batch: MicroBatch, new_lines: DataFrame, new_versions: DataFrame
    ) -> None:
        prior_skus = filter_referenced_rows(
            sku_table.read(before=batch.id), "id", new_lines, "sku_id"
        )
        branded_lines = with_sku_as_of(
            new_lines, prior_skus, new_versions, "arrived_at", ["tm_id"]
        )
        messages = encode(
            with_numeric_quantity(branded_lines), schemas.BRANDED_LINE, LINE_TOPIC
        )
        batch.write(
            (sku_table.upsert, new_versions),
            (warehouse.topics(LINE_TOPIC).publish, messages),
        )

    return first_arrival_stage(
        progress / LINE_TOPIC,
        [lines, sku_versions],
        process,
        keys=["once"],
        one_source=True,
    )


def lifecycle_stage(
    db_changes: DataFrame, warehouse: Warehouse, progress: Progress
) -> Stage:
    """Merge each order's changes into one milestone row, tolerating duplicate and out-of-order changes."""
    table_name = "order_info"

    def process(batch: MicroBatch, envelopes: DataFrame) -> None:
        envelopes = batch.keep(envelopes)
        order_states = parse_typed_rows(
            extract_envelope_rows(envelopes, MAXWELL), table_name, schemas.ORDER_STATE
        )
        batch.write(
            (
                warehouse.order_lifecycle.upsert,
                lifecycle.extract_milestones(
                    order_states.where(F.col("reason").isNull())
                ),
            ),
            (
                warehouse.quarantine(LIFECYCLE).append,
                to_rejects(order_states, "seq").union(
                    get_empty_message_rejects(envelopes, table_name)
                ),
            ),
        )

    envelopes = parse_envelopes(filter_feed(db_changes, MAXWELL), table_name).where(
        F.col("op").isin(*ROW_OPS)
    )
    return Stage(progress / LIFECYCLE, envelopes.drop("body"), process)


def keyless_rows_stage(
    changes: DataFrame,
    table_schemas: dict[str, StructType],
    warehouse: Warehouse,
    progress: Progress,
) -> Stage:
    """Quarantine CDC rows that the order stages skip because they have no valid id."""
    keyless_df = changes.where(F.col("row_id").isNull())
    rejects = (
        to_rejects(parse_typed_rows(keyless_df, *name_and_schema), "seq")
        for name_and_schema in table_schemas.items()
    )
    quarantine = warehouse.quarantine(KEYLESS_ROWS)
    return sink_stage(progress / KEYLESS_ROWS, union_all(rejects), quarantine.append)


def read_topic_rows(warehouse: Warehouse, topic: str, schema: StructType) -> DataFrame:
    """Return a stream of the typed rows published by the stage named ``topic``."""
    return decode(warehouse.topics(topic).subscribe(topic), schema)


def only(stream: DataFrame, schema: StructType) -> DataFrame:
    """Select the stream's columns that are in ``schema`` or contain arrival metadata.

    Catalyst cannot prune columns across a micro-batch boundary, so stages prune them up front.
    """
    selected_columns = {*schema.names, "arrived_at", "seq", "pos"}
    return stream.select(*(name for name in stream.columns if name in selected_columns))


def _read_prior_user_status(
    orders: DataFrame, warehouse: Warehouse, batch: MicroBatch
) -> DataFrame:
    """Read the status of the orders' users from before this batch, so a replay produces the same flags."""
    return warehouse.live_user_status.matching(orders, before=batch.id)


def _flag_first_orders(orders: DataFrame, prior_buyers: DataFrame) -> DataFrame:
    return order_rules.flag_first_orders(
        order_rules.filter_dated(orders), order_rules.arrival_order(), prior_buyers
    )


def _get_new_buyers(flagged_df: DataFrame) -> DataFrame:
    first_orders = flagged_df.where(F.col("if_first_order") == order_rules.YES)
    return order_rules.build_buyer_status(first_orders).withColumn(
        "in_history", F.lit(False)
    )
