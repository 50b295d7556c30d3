"""The CLI runs jobs and queries their output tables."""

import shlex

import pytest

from tests.compare import assert_rows
from tests.rows import HOUR, append_input_rows, make_launch_log, line, order
from tillhouse import cli
from tillhouse.jobs import serving
from tillhouse.operators.dimensions import ALL_DIMENSIONS
from tillhouse.plans.settings import USER_LABELS, REPORT_DAY
from tillhouse.sources.kafka import Kafka


@pytest.fixture
def run(spark):
    return lambda command: cli.run(
        spark, cli.build_parser().parse_args(shlex.split(command))
    )


def test_jobs_populate_dashboard_tables(
    spark, run, inputs, warehouse, tmp_path, capsys
):
    for dimension in ALL_DIMENSIONS:
        append_input_rows(inputs.path, dimension.source, [])
    append_input_rows(
        inputs.path,
        "app_log",
        [
            make_launch_log(1, "a", 0),
            make_launch_log(2, "a", HOUR),
            make_launch_log(3, "b", -11 * HOUR),
        ],
    )
    append_input_rows(inputs.path, "order_info", [order(1, original=20)])
    append_input_rows(
        inputs.path, "order_detail", [line(1, sku_name="Pro Max"), line(2)]
    )
    warehouse_arg = f"--warehouse {warehouse.root.uri}"
    run(
        f"stream dau-index --input {inputs.path} {warehouse_arg} --progress {tmp_path}/p --mode finish"
    )
    run(f"batch rebuild-order-wide --input {inputs.path} {warehouse_arg}")

    run(
        f"serve compare-hours {warehouse_arg} --day 2024-06-18 --metrics dau --save {tmp_path}/hours"
    )
    hourly_df = spark.read.parquet(f"{tmp_path}/hours")
    assert_rows(hourly_df, [("dau", "today", "10", 1), ("dau", "yesterday", "23", 1)])
    run(
        f"serve find-sales {warehouse_arg} --day 2024-06-18 --page 2 --size 1 --save {tmp_path}/page"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/page").select("order_detail_id", "total"),
        [(2, 2)],
    )
    run(f"serve headline {warehouse_arg} --day 2024-06-18")
    assert "100.00" in capsys.readouterr().out
    assert_rows(serving.sales_map(warehouse), [(None, 2, 100)])
    facets_df = serving.sales_by_buyer(warehouse, USER_LABELS, REPORT_DAY, "MAX")
    assert_rows(facets_df, [("age", None, 1, 1.0), ("gender", None, 1, 1.0)])


def test_document_search_supports_pagination(spark, run, inputs, warehouse, tmp_path):
    film = {"name": "Red Sea", "actor_list": [{"name": "Ann"}]}
    append_input_rows(
        inputs.path,
        "search_docs",
        [film | {"id": i, "put_seq": i, "score": i / 2} for i in range(5)],
    )
    warehouse_arg = f"--warehouse {warehouse.root.uri}"
    run(f"batch index-documents --input {inputs.path} {warehouse_arg}")
    run(
        f"serve find-documents {warehouse_arg} --text red --actor Ann --offset 1 --size 2 --save {tmp_path}/page"
    )
    page_df = spark.read.parquet(f"{tmp_path}/page").select(
        "rank_no", "id", "highlight"
    )
    assert_rows(page_df, [(2, 3, "<em>Red</em> Sea"), (3, 2, "<em>Red</em> Sea")])


@pytest.mark.parametrize(
    "command",
    [
        "serve compare-hours --warehouse w --day 2024-06-18 --metrics visits",
        "serve compare-hours --warehouse w --day yesterday",
        "stream dimension-updates --input i --warehouse w --progress p --dimensions dim_cart",
        "stream order-wide --input i --warehouse w",
    ],
)
def test_rejects_invalid_commands_before_spark_starts(command):
    with pytest.raises(SystemExit):
        cli.main(shlex.split(command))


def test_parses_positions_as_per_partition_offsets():
    command = "stream feed-consumer --input i --warehouse w --progress p --feed canal --consumer c"
    options = cli.build_parser().parse_args(
        shlex.split(f"{command} --positions 0=5,2=9")
    )
    assert options.positions == {0: 5, 2: 9}


def test_kafka_options_propagate_to_input_and_topic_readers(run, monkeypatch):
    captured_configs = []

    def capture_config(config, topics):
        captured_configs.append(config)
        raise ConnectionError

    monkeypatch.setattr(Kafka, "reader_options", capture_config)
    options = """--kafka broker.invalid --kafka-group g --kafka-offsets '{"a": {"0": 5}}' --records-per-batch 9"""
    for job in ("log-intake --input i --kafka-inputs app_log=a", "brand-revenue"):
        with pytest.raises(ConnectionError):
            run(f"stream {job} --warehouse w --progress p {options}")
    assert captured_configs == [Kafka("broker.invalid", "g", {"a": {"0": 5}}, 9)] * 2


def test_serving_api_rejects_unknown_metric(warehouse):
    with pytest.raises(ValueError, match="visits"):
        serving.compare_hours(warehouse, REPORT_DAY, ["visits"])


def test_empty_warehouse_returns_zero_metrics(warehouse):
    assert_rows(serving.headline(warehouse, REPORT_DAY).select("value"), [(0,)] * 3)
    assert_rows(
        serving.hourly_chart(warehouse, REPORT_DAY).select("today", "yesterday"),
        [(0, 0)] * 48,
    )
