"""Large micro-batches are evenly partitioned and cached in compressed form. All test data is synthetic."""

from random import Random

from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_rows
from tests.rows import append_input_rows, line, money, order
from tillhouse.jobs import live
from tillhouse.operators.messages import to_messages
from tillhouse.operators.waiting import SLIDING_JOIN_WINDOW
from tillhouse.plans.runs import run_single_pass
from tillhouse.plans.settings import USER_LABELS
from tillhouse.session import session_settings, get_shuffle_partitions
from tillhouse.streaming.orders import LINE_TOPIC
from tillhouse.streaming.pairing import JoinBuffer
from tillhouse.streaming.runtime import Job, Stage

NUM_LINES = 5000
SKU_NAME = "bestseller " * 100


def append_hot_sku_lines(shop, arrival_seconds: list[int]) -> None:
    """Append one order whose lines all share a SKU, cycling through the given arrival times."""
    lines = [
        line(
            i,
            arrived=arrival_seconds[i % len(arrival_seconds)],
            sku_id=1,
            sku_name=SKU_NAME,
        )
        for i in range(NUM_LINES)
    ]
    append_input_rows(
        shop.path, "order_info", [order(1, final=NUM_LINES, original=10 * NUM_LINES)]
    )
    append_input_rows(shop.path, "order_detail", lines)


def measure_cached_bytes_per_line(spark, monkeypatch, job: Job) -> float:
    """Run a job and return its peak cached bytes per order line, sampled at the start of each join."""

    def get_cached_bytes_by_rdd() -> dict[int, int]:
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark._jsc.sc().getRDDStorageInfo()
        }

    already_cached = get_cached_bytes_by_rdd()
    cache_sizes = []
    original_meet = JoinBuffer.meet

    def record_cache_size(*args):
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        cache_sizes.append(
            sum(
                size
                for rdd_id, size in get_cached_bytes_by_rdd().items()
                if rdd_id not in already_cached
            )
        )
        return original_meet(*args)

    monkeypatch.setattr(JoinBuffer, "meet", record_cache_size)
    run_single_pass(job)
    return max(cache_sizes) / NUM_LINES


def test_large_topic_file_is_split_across_partitions(spark, warehouse):
    body = F.sha2(F.col("id").cast("string"), 512)
    topics = warehouse.topics("lines")
    topics.publish(
        to_messages(spark.range(0, 150_000, 1, 1), topic=F.lit("lines"), body=body), 0
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        row_counts = [
            count
            for _, count in collect_rows(
                topics.read().groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(row_counts) == 150_000 and max(row_counts) < 75_000


def test_shuffle_partitions_scale_with_backlog_input_partitions(
    spark, inputs, progress
):
    partition_counts = []
    for num_files in (1, 20):
        for order_id in range(num_files):
            append_input_rows(inputs.path, "order_info", [order(order_id)])
        stream = inputs.stream("order_info")
        stage = Stage(
            progress,
            stream,
            lambda batch, df: partition_counts.append(
                get_shuffle_partitions(batch.spark)
            ),
        )
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
            Job([stage]).catch_up()
    assert partition_counts == [get_shuffle_partitions(spark), 20]


def test_order_wide_join_compresses_cached_lines(
    spark, shop, warehouse, progress, monkeypatch
):
    append_hot_sku_lines(shop, [0])
    job = live.order_wide(shop, warehouse, progress, USER_LABELS, SLIDING_JOIN_WINDOW)
    assert (
        0 < measure_cached_bytes_per_line(spark, monkeypatch, job) < len(SKU_NAME) / 3
    )
    wide_df = warehouse.order_wide.read().select(
        "order_detail_id", "sku_name", "final_detail_amount"
    )
    assert_rows(wide_df, [(i, SKU_NAME, money(1)) for i in range(NUM_LINES)])


def test_sliding_window_join_compresses_cached_lines(
    spark, shop, warehouse, progress, monkeypatch
):
    append_hot_sku_lines(shop, [19, 20])
    job = live.buffered_join(
        shop, warehouse, progress, USER_LABELS, SLIDING_JOIN_WINDOW
    )
    assert (
        0 < measure_cached_bytes_per_line(spark, monkeypatch, job) < len(SKU_NAME) / 3
    )
    joined_df = warehouse.joined_lines.read().select("order_detail_id", "sku_name")
    assert_rows(joined_df, [(i, SKU_NAME) for i in range(0, NUM_LINES, 2)])


def test_ten_minute_join_compresses_cached_lines(
    spark, shop, warehouse, progress, monkeypatch
):
    append_hot_sku_lines(shop, [600, 601])
    job = live.buffered_join(shop, warehouse, progress, USER_LABELS)
    assert (
        0 < measure_cached_bytes_per_line(spark, monkeypatch, job) < len(SKU_NAME) / 3
    )
    joined_df = warehouse.joined_lines.read().select("order_detail_id", "sku_name")
    assert_rows(joined_df, [(i, SKU_NAME) for i in range(0, NUM_LINES, 2)])


def test_sliding_window_join_reads_backlog_in_small_partitions(
    spark, shop, warehouse, progress, monkeypatch
):
    rng = Random(0)
    partition_sizes = []
    original_meet = JoinBuffer.meet
    append_input_rows(shop.path, "order_info", [order(1)])
    append_input_rows(
        shop.path,
        "order_detail",
        [line(i, sku_name=rng.randbytes(6000).hex()) for i in range(NUM_LINES)],
    )

    def record_partition_sizes(join_buffer, batch, orders, lines):
        sizes_df = lines.groupBy(F.spark_partition_id()).agg(
            F.sum(F.length("sku_name"))
        )
        partition_sizes.extend(size for _, size in collect_rows(sizes_df))
        return original_meet(join_buffer, batch, orders, lines)

    monkeypatch.setattr(JoinBuffer, "meet", record_partition_sizes)
    with session_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": "128m",
        },
    ):
        run_single_pass(
            live.buffered_join(
                shop, warehouse, progress, USER_LABELS, SLIDING_JOIN_WINDOW
            )
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"
    assert (
        sum(partition_sizes) == NUM_LINES * 12_000 and max(partition_sizes) < 24 << 20
    )
    assert_rows(
        warehouse.joined_lines.read().select("order_detail_id"),
        [(i,) for i in range(NUM_LINES)],
    )


def test_ten_minute_join_spreads_hot_sku_across_partitions(
    spark, shop, warehouse, progress, small_hot_keys
):
    skus = [1 if i % 2 else i or None for i in range(NUM_LINES)]
    append_input_rows(
        shop.path, "sku_info", [{"id": 1, "tm_id": 7}, {"id": 2, "tm_id": 8}]
    )
    append_input_rows(shop.path, "order_info", [order(1)])
    append_input_rows(
        shop.path, "order_detail", [line(i, sku_id=sku) for i, sku in enumerate(skus)]
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        run_single_pass(live.buffered_join(shop, warehouse, progress, USER_LABELS))
    rows_per_file_df = (
        warehouse.topics(LINE_TOPIC).read().groupBy(F.input_file_name()).count()
    )
    assert max(count for _, count in collect_rows(rows_per_file_df)) < NUM_LINES / 4
    joined_df = warehouse.joined_lines.read().select(
        "order_detail_id", "sku_id", "tm_id"
    )
    assert_rows(
        joined_df, [(i, sku, {1: 7, 2: 8}.get(sku)) for i, sku in enumerate(skus)]
    )
