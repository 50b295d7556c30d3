"""Test that approximate reports match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.compare import collect_rows, run_sql
from tests.rows import DAY, delete_last_commit, append_input_rows, line
from tillhouse.jobs import live
from tillhouse.operators import sketches
from tillhouse.plans import (
    brands,
    brands_sql,
    devices,
    devices_sql,
    orders,
    orders_sql,
    sales,
    sales_sql,
)
from tillhouse.streaming.monitors import MAX_SKU_COUNTERS


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, test_data, awkward_dir) -> str:
    return str(test_data / "sf0.1") if request.param == "sample" else awkward_dir


def close_to(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def assert_dominant_skus(estimated: list[tuple], exact: list[tuple]) -> None:
    estimates_by_key = {row[:3]: row[3] for row in estimated}
    for *key, exact_count in exact:
        daily_total = key[-1]
        estimate = estimates_by_key.pop(tuple(key), None)
        if estimate is None:
            assert exact_count < 0.02 * daily_total
        else:
            assert (
                exact_count >= 0.01 * daily_total
                and abs(estimate - exact_count) <= 0.01 * daily_total
            )
    assert not estimates_by_key


def test_rolling_device_estimates_are_within_tolerance(spark, data_dir):
    exact = collect_rows(run_sql(devices_sql.EXACT_ROLLING_DEVICES, data_dir))
    estimated = collect_rows(devices.active_devices_approx(spark, data_dir))
    assert {row[0]: row[1:] for row in estimated} == {
        row[0]: close_to(row[1:]) for row in exact
    }


def test_high_cardinality_device_sketch_is_small_and_accurate(spark):
    launches_df = spark.range(500_000).selectExpr(
        "DATE '2024-06-18' AS dt", "string(id) AS mid"
    )
    sketch_df = sketches.build_daily_device_sketches(launches_df)
    assert len(sketch_df.first().sketch) < 17_000
    assert sketches.estimate_rolling_devices(sketch_df).first().devices_30d == close_to(
        500_000
    )


def test_brand_buyer_estimates_are_within_tolerance(spark, data_dir):
    exact = collect_rows(run_sql(brands_sql.EXACT_BRAND_BUYERS, data_dir))
    estimated = collect_rows(brands.trademark_buyers_approx(spark, data_dir))
    assert {row[:3]: row[3] for row in estimated} == {
        row[:3]: close_to(row[3]) for row in exact
    }


def test_arrival_gap_quantiles_are_within_rank_tolerance(spark, data_dir):
    gaps_by_day = dict(collect_rows(run_sql(sales_sql.SORTED_ARRIVAL_GAPS, data_dir)))
    quantiles = collect_rows(sales.arrival_gap_quantiles(spark, data_dir))
    assert Counter(day for day, *_ in quantiles) == dict.fromkeys(gaps_by_day, 4)
    for day, permille, count, gap in quantiles:
        min_rank = bisect_left(gaps_by_day[day], gap) + 1
        max_rank = bisect_right(gaps_by_day[day], gap)
        rank_tolerance = count / 1000 + 1
        assert count == len(gaps_by_day[day]) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * permille / 1000
            <= max_rank + rank_tolerance
        )


def test_heavy_hitter_sku_estimates_are_within_tolerance(spark, data_dir):
    exact = collect_rows(run_sql(orders_sql.EXACT_SKU_TRAFFIC, data_dir))
    assert_dominant_skus(
        collect_rows(orders.stream_hot_skus_approx(spark, data_dir)), exact
    )


def test_sku_summaries_stay_bounded_and_accurate_across_replays(
    inputs, warehouse, progress
):
    for step in range(3):
        skus = (
            [1] * 21
            + [2] * 9
            + [3] * 70 * (step == 2)
            + [*range(10 + 900 * step, 900 * (step + 1))]
        )
        rows = [line(0, arrived=step, sku_id=sku) for sku in skus]
        append_input_rows(
            inputs.path,
            "order_detail",
            rows + [line(0, arrived=-DAY, sku_id=5)] * (step == 0),
        )
        job = live.sku_traffic(inputs, warehouse, progress)
        delete_last_commit(job)
        job.catch_up()
    summaries_df = warehouse.sku_traffic.current()
    assert all(
        len(counters) <= MAX_SKU_COUNTERS for *_, counters in collect_rows(summaries_df)
    )
    assert_dominant_skus(
        collect_rows(
            sketches.find_heavy_hitter_skus(summaries_df, 0.02, MAX_SKU_COUNTERS)
        ),
        collect_rows(run_sql(orders_sql.EXACT_SKU_TRAFFIC, inputs.path)),
    )
