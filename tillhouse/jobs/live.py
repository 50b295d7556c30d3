"""Streaming job definitions. Each takes its inputs, a warehouse and a checkpoint location.

Building a job does not start it: call ``start``, ``catch_up`` or ``finish`` on the result. A job
rebuilt with the same three locations resumes from its checkpoint.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.people import UserLabels
from tillhouse.operators.allocation import with_numeric_quantity
from tillhouse.operators.brands import brand_stats
from tillhouse.operators.changes import (
    CANAL,
    MAXWELL,
    get_inserted_rows,
    parse_keyed_rows,
)
from tillhouse.operators.dimensions import (
    ALL_DIMENSIONS,
    SKU,
    TRADEMARK,
    Dimension,
    Dimensions,
)
from tillhouse.operators.lifecycle import extract_milestones
from tillhouse.operators.logs import START_TOPIC
from tillhouse.operators.sales import OrderHistory
from tillhouse.operators.waiting import (
    SLIDING_JOIN_WINDOW,
    TEN_MINUTE_JOIN_WINDOW,
    Wait,
)
from tillhouse.sources.inputs import ShopInputs
from tillhouse.sources.tables import INITIAL_LOAD_BATCH_ID
from tillhouse.streaming import devices, intake, monitors, orders, pairing, revenue
from tillhouse.streaming.dimensions import (
    dimension_stage,
    feed_dimensions_stage,
    load_dimensions,
)
from tillhouse.streaming.orders import LINE_TOPIC, ORDER_TOPIC, only, read_topic_rows
from tillhouse.streaming.pairing import WIDE_TOPIC, to_wide_messages
from tillhouse.streaming.progress import Progress
from tillhouse.streaming.runtime import Job, Stage
from tillhouse.warehouse import Warehouse

_ORDER_TABLES = {"order_info": schemas.ORDER, "order_detail": schemas.LINE}


def log_intake(inputs: ShopInputs, warehouse: Warehouse, progress: Progress) -> Job:
    """Archive every raw app log by day, and split the stream into start logs and event logs."""
    logs = inputs.stream("app_log")
    stage_builders = (intake.log_archive_stage, intake.log_split_stage)
    return Job(
        [build_stage(logs, warehouse, progress) for build_stage in stage_builders]
    )


def dau_index(inputs: ShopInputs, warehouse: Warehouse, progress: Progress) -> Job:
    """Maintain the daily active device index: the first launch received per device and day."""
    return Job(devices.dau_index_stages(inputs.stream("app_log"), warehouse, progress))


def hourly_devices(inputs: ShopInputs, warehouse: Warehouse, progress: Progress) -> Job:
    """Maintain hourly active device counts, updating them for late-arriving launches."""
    return Job(
        [devices.hourly_devices_stage(inputs.stream("app_log"), warehouse, progress)]
    )


def device_sessions(
    inputs: ShopInputs, warehouse: Warehouse, progress: Progress
) -> Job:
    """Sessionize each device's logs with a 30-minute inactivity gap."""
    return Job([devices.session_stage(inputs.stream("app_log"), warehouse, progress)])


def routing(
    inputs: ShopInputs, warehouse: Warehouse, progress: Progress, feed: str
) -> Job:
    """Route a CDC feed to one topic per table."""
    return Job(
        [intake.routing_stage(inputs.stream("db_changes"), feed, warehouse, progress)]
    )


def change_archive(inputs: ShopInputs, warehouse: Warehouse, progress: Progress) -> Job:
    """Archive deduplicated CDC messages by day, for consumers that read at their own pace."""
    return Job(
        [intake.change_archive_stage(inputs.stream("db_changes"), warehouse, progress)]
    )


def feed_consumer(
    inputs: ShopInputs,
    warehouse: Warehouse,
    progress: Progress,
    feed: str,
    consumer: str,
    positions: Mapping[int, int],
) -> Job:
    """Deliver a CDC feed to a named consumer, starting after the saved offset in each partition."""
    stream = inputs.stream("db_changes")
    return Job(
        [intake.consumer_stage(stream, feed, consumer, positions, warehouse, progress)]
    )


def dimension_updates(
    inputs: ShopInputs,
    warehouse: Warehouse,
    progress: Progress,
    dimensions: Sequence[Dimension] = ALL_DIMENSIONS,
) -> Job:
    """Load dimensions from the export, then apply updates from the Maxwell CDC feed."""
    load_dimensions(dimensions, inputs, warehouse)
    return Job(
        [
            feed_dimensions_stage(
                inputs.stream("db_changes"), dimensions, warehouse, progress
            )
        ]
    )


def order_headers(
    inputs: ShopInputs, warehouse: Warehouse, progress: Progress, labels: UserLabels
) -> Job:
    """Flag first orders, enrich with province and user, then index and publish the orders."""
    stream = inputs.stream("order_info")
    dimensions = Dimensions.exported(inputs)
    return Job([orders.order_stage(stream, dimensions, labels, warehouse, progress)])


def order_lines(inputs: ShopInputs, warehouse: Warehouse, progress: Progress) -> Job:
    """Enrich order lines with product, brand and category, and publish them."""
    stream = inputs.stream("order_detail")
    dimensions = Dimensions.exported(inputs)
    return Job([orders.line_stage(stream, dimensions, warehouse, progress)])


def first_orders(inputs: ShopInputs, warehouse: Warehouse, progress: Progress) -> Job:
    """Flag first orders in the Maxwell feed, treating users with exported orders as returning customers."""
    orders.load_user_status(inputs.table("order_info"), warehouse)
    inserts = get_inserted_rows(inputs.stream("db_changes"), MAXWELL, "order_info")
    stream = parse_keyed_rows(inserts, "order_info", schemas.ORDER)
    return Job([orders.first_order_stage(stream, warehouse, progress)])


def order_lifecycle(
    inputs: ShopInputs, warehouse: Warehouse, progress: Progress
) -> Job:
    """Maintain one row per order with its payment, cancellation, completion and refund timestamps."""
    exported_orders = (
        OrderHistory(inputs)
        .orders()
        .withColumns({"seq": F.lit(None), "op": F.lit(None)})
    )
    warehouse.order_lifecycle.append(
        extract_milestones(exported_orders), INITIAL_LOAD_BATCH_ID
    )
    return Job(
        [orders.lifecycle_stage(inputs.stream("db_changes"), warehouse, progress)]
    )


def order_wide(
    inputs: ShopInputs,
    warehouse: Warehouse,
    progress: Progress,
    labels: UserLabels,
    wait: Wait = SLIDING_JOIN_WINDOW,
) -> Job:
    """Enrich and join headers and lines, allocate payments, then write and publish the wide rows."""
    enrichment_stages = _build_order_stages(inputs, warehouse, progress, labels)
    return Job(enrichment_stages, [_build_wide_stage(warehouse, progress, wait)])


def buffered_join(
    inputs: ShopInputs,
    warehouse: Warehouse,
    progress: Progress,
    labels: UserLabels,
    wait: Wait = TEN_MINUTE_JOIN_WINDOW,
) -> Job:
    """Enrich and join headers and lines, and write the wide rows without allocating payments."""
    headers = read_topic_rows(warehouse, ORDER_TOPIC, schemas.ENRICHED_ORDER)
    lines = read_topic_rows(warehouse, LINE_TOPIC, schemas.ENRICHED_LINE)
    join_stage = pairing.join_stage(
        headers, lines, wait, warehouse, progress, warehouse.topics_may_repeat
    )
    return Job(_build_order_stages(inputs, warehouse, progress, labels), [join_stage])


def payment_allocation(
    inputs: ShopInputs,
    warehouse: Warehouse,
    progress: Progress,
    wait: Wait = TEN_MINUTE_JOIN_WINDOW,
) -> Job:
    """Join the raw header and line streams, and allocate each payment across lines as they arrive."""
    headers = inputs.stream("order_info")
    lines = inputs.stream("order_detail")
    return Job(
        [_build_allocated_lines_stage(headers, lines, wait, warehouse, progress)]
    )


def dashboard_tables(
    inputs: ShopInputs,
    warehouse: Warehouse,
    progress: Progress,
    wait: Wait = TEN_MINUTE_JOIN_WINDOW,
) -> Job:
    """Maintain only the tables the dashboard reads: the DAU index, allocated lines and brand stats."""

    def build_outputs(lines: DataFrame):
        sales = Dimensions.exported(inputs).narrowed_to(lines).with_brand(lines)
        return [
            (warehouse.allocated_lines.append, lines),
            (warehouse.brand_stats.append, brand_stats(sales)),
        ]

    headers = inputs.stream("order_info")
    lines = inputs.stream("order_detail")
    allocation_stage = _build_allocated_lines_stage(
        headers, lines, wait, warehouse, progress, build_outputs
    )
    return Job(
        [*dau_index(inputs, warehouse, progress).stages.values(), allocation_stage]
    )


def unmatched_orders(
    inputs: ShopInputs,
    warehouse: Warehouse,
    progress: Progress,
    wait: Wait = TEN_MINUTE_JOIN_WINDOW,
) -> Job:
    """Write the headers and lines that have no match within the join window."""
    headers = inputs.stream("order_info")
    lines = inputs.stream("order_detail")
    return Job([pairing.unmatched_stage(headers, lines, wait, warehouse, progress)])


def brand_revenue(
    warehouse: Warehouse, progress: Progress, source: Warehouse | None = None
) -> Job:
    """Aggregate sales published by ``source`` (default: ``warehouse``) per brand and 5-second window."""
    return _build_brand_job(
        revenue.brand_stats_stage, warehouse, progress, source or warehouse
    )


def brand_leaders(
    warehouse: Warehouse, progress: Progress, source: Warehouse | None = None
) -> Job:
    """Maintain the top three brands per hour from the published sales."""
    return _build_brand_job(
        revenue.brand_leaders_stage, warehouse, progress, source or warehouse
    )


def running_revenue(
    inputs: ShopInputs, warehouse: Warehouse, progress: Progress
) -> Job:
    """Maintain the running order count and amount for each day."""
    return Job(
        [
            revenue.running_revenue_stage(
                inputs.stream("order_info"), warehouse, progress
            )
        ]
    )


def line_flow(inputs: ShopInputs, warehouse: Warehouse, progress: Progress) -> Job:
    """Count order lines in 20-second windows that slide every 5 seconds."""
    return Job(
        [
            monitors.line_throughput_stage(
                inputs.stream("order_detail"), warehouse, progress
            )
        ]
    )


def sku_traffic(inputs: ShopInputs, warehouse: Warehouse, progress: Progress) -> Job:
    """Track the heavy-hitter SKUs in each day's order lines, using bounded state."""
    return Job(
        [monitors.sku_traffic_stage(inputs.stream("order_detail"), warehouse, progress)]
    )


def payment_timeouts(
    inputs: ShopInputs, warehouse: Warehouse, progress: Progress
) -> Job:
    """Raise an alert for each new order that expires without being paid or cancelled."""
    return Job(
        [
            monitors.payment_timeout_stage(
                inputs.stream("db_changes"), warehouse, progress
            )
        ]
    )


def brand_revenue_chain(
    inputs: ShopInputs,
    warehouse: Warehouse,
    progress: Progress,
    wait: Wait = TEN_MINUTE_JOIN_WINDOW,
) -> Job:
    """Compute brand revenue from the raw Maxwell feed, via SKU and brand lookups and the order join."""
    load_dimensions([SKU, TRADEMARK], inputs, warehouse)

    def read_changes(*tables: str) -> DataFrame:
        return intake.read_routed_changes(warehouse, MAXWELL, *tables)

    def build_outputs(lines: DataFrame):
        sales = warehouse.dimensions().with_brand_name(lines)
        return [
            (warehouse.allocated_lines.append, lines),
            (warehouse.brand_stats.append, brand_stats(sales)),
        ]

    table_schemas = {**_ORDER_TABLES, SKU.source: SKU.source_schema}
    headers = parse_keyed_rows(
        read_changes("order_info"), "order_info", schemas.ORDER_TOTALS
    )
    lines = read_topic_rows(warehouse, LINE_TOPIC, schemas.BRANDED_LINE)
    return Job(
        *routing(inputs, warehouse, progress, MAXWELL).layers,
        [
            orders.line_brand_stage(
                read_changes("order_detail", SKU.source), warehouse, progress
            ),
            dimension_stage(
                read_changes(TRADEMARK.source), TRADEMARK, warehouse, progress
            ),
            orders.keyless_rows_stage(
                read_changes(*table_schemas), table_schemas, warehouse, progress
            ),
        ],
        [
            pairing.allocation_stage(
                headers, lines, wait, build_outputs, warehouse, progress
            )
        ],
    )


def hourly_revenue_chain(
    inputs: ShopInputs,
    warehouse: Warehouse,
    progress: Progress,
    wait: Wait = TEN_MINUTE_JOIN_WINDOW,
) -> Job:
    """Populate the allocated lines table from the raw Canal feed, via the order join."""
    changes = intake.read_routed_changes(warehouse, CANAL, *_ORDER_TABLES)
    headers, lines = (
        parse_keyed_rows(changes, *table_spec) for table_spec in _ORDER_TABLES.items()
    )
    return Job(
        *routing(inputs, warehouse, progress, CANAL).layers,
        [
            _build_allocated_lines_stage(headers, lines, wait, warehouse, progress),
            orders.keyless_rows_stage(changes, _ORDER_TABLES, warehouse, progress),
        ],
    )


def whole_warehouse(
    inputs: ShopInputs,
    warehouse: Warehouse,
    progress: Progress,
    labels: UserLabels,
    wait: Wait = TEN_MINUTE_JOIN_WINDOW,
    feed: str = MAXWELL,
) -> Job:
    """Run every layer, from app logs and a CDC feed to the dashboard tables.

    Stages communicate only through topics and tables, so each can stop and restart independently.
    To treat users with past orders as returning customers, run the batch job ``load_order_history`` first.
    """
    load_dimensions(ALL_DIMENSIONS, inputs, warehouse)

    def read_changes(*tables: str) -> DataFrame:
        return intake.read_routed_changes(warehouse, feed, *tables)

    headers, lines = (
        parse_keyed_rows(read_changes(name), name, schema)
        for name, schema in _ORDER_TABLES.items()
    )
    return Job(
        [
            *log_intake(inputs, warehouse, progress).stages.values(),
            *routing(inputs, warehouse, progress, feed).stages.values(),
        ],
        [
            *devices.dau_index_stages(
                intake.read_log_topics(warehouse, START_TOPIC), warehouse, progress
            ),
            *(
                dimension_stage(read_changes(dim.source), dim, warehouse, progress)
                for dim in ALL_DIMENSIONS
            ),
            orders.keyless_rows_stage(
                read_changes(*_ORDER_TABLES), _ORDER_TABLES, warehouse, progress
            ),
        ],
        [
            orders.order_stage(
                headers, warehouse.dimensions(), labels, warehouse, progress
            ),
            orders.line_stage(lines, warehouse.dimensions(), warehouse, progress),
        ],
        [_build_wide_stage(warehouse, progress, wait)],
        *brand_revenue(warehouse, progress).layers,
    )


def _build_brand_job(
    build_stage: Callable[..., Stage],
    warehouse: Warehouse,
    progress: Progress,
    source: Warehouse,
) -> Job:
    sales = read_topic_rows(source, WIDE_TOPIC, schemas.BRAND_SALE)
    return Job([build_stage(sales, warehouse, progress, source.topics_may_repeat)])


def _build_order_stages(
    inputs: ShopInputs, warehouse: Warehouse, progress: Progress, labels: UserLabels
) -> list[Stage]:
    return [
        *order_headers(inputs, warehouse, progress, labels).stages.values(),
        *order_lines(inputs, warehouse, progress).stages.values(),
    ]


def _build_wide_stage(warehouse: Warehouse, progress: Progress, wait: Wait) -> Stage:
    def build_outputs(wide_df: DataFrame):
        return [
            (warehouse.order_wide.append, wide_df),
            (warehouse.topics(WIDE_TOPIC).publish, to_wide_messages(wide_df)),
        ]

    headers = read_topic_rows(warehouse, ORDER_TOPIC, schemas.ENRICHED_ORDER)
    lines = read_topic_rows(warehouse, LINE_TOPIC, schemas.ENRICHED_LINE)
    return pairing.allocation_stage(
        headers,
        lines,
        wait,
        build_outputs,
        warehouse,
        progress,
        warehouse.topics_may_repeat,
    )


def _build_allocated_lines_stage(
    headers: DataFrame,
    lines: DataFrame,
    wait: Wait,
    warehouse: Warehouse,
    progress: Progress,
    build_outputs: pairing.OutputBuilder | None = None,
) -> Stage:
    return pairing.allocation_stage(
        only(headers, schemas.ORDER_TOTALS),
        with_numeric_quantity(only(lines, schemas.PRICED_LINE)),
        wait,
        build_outputs
        or (lambda allocated_df: [(warehouse.allocated_lines.append, allocated_df)]),
        warehouse,
        progress,
    )
