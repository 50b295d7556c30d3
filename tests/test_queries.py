"""Check every query with an exact result against an independent SQL reference query."""

import inspect
import re
from dataclasses import dataclass
from random import Random

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.compare import assert_matches_sql, get_physical_plan
from tests.rows import delete_last_commit, append_input_rows
from tests.sql_pairs import SQL_BY_QUERY, STREAMING_QUERIES
from tillhouse.plans import devices, orders, runs, sales
from tillhouse.sources.inputs import ShopInputs
from tillhouse.sources.tables import KeyedTable


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_matches_sql_on_sample_data(spark, test_data, written_plans, query):
    data_dir = str(test_data / "sf0.001")
    result_df = query(spark, data_dir)
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        "".join([*written_plans, get_physical_plan(result_df)]),
    )
    assert_matches_sql(result_df, SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [query for query in SQL_BY_QUERY if query not in STREAMING_QUERIES],
    ids=name_of,
)
def test_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward_dir, small_hot_keys, query
):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


@dataclass(frozen=True)
class IncrementalInputs(ShopInputs):
    """Inputs that stream from an incrementally populated landing directory."""

    landing: str = ""

    def stream(self, name):
        return ShopInputs(self.spark, self.landing).stream(name)


def split_into_batches(rows: list[dict], num_batches: int) -> list[list[dict]]:
    """Sort rows by arrival time, shuffling ties, and split them into batches of roughly equal size."""
    shuffled_rows = Random(0).sample(rows, len(rows))
    sorted_rows = sorted(
        shuffled_rows, key=lambda row: row.get("arrived_at") or row["received_at"]
    )
    return [
        sorted_rows[len(rows) * i // num_batches : len(rows) * (i + 1) // num_batches]
        for i in range(num_batches)
    ]


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a checker that feeds a query in batches, restarting its job for each batch and replaying some."""
    tables = generate_edge_case_tables()

    def check_query(query, num_batches: int, replay_from: int) -> None:
        def run_with_interruptions(spark, data_dir, build_job, *args):
            inputs = IncrementalInputs(spark, data_dir, landing=str(tmp_path))
            warehouse = runs.create_warehouse(spark)
            for batch_index in range(num_batches):
                for name in ("app_log", "db_changes", "order_info", "order_detail"):
                    append_input_rows(
                        tmp_path,
                        name,
                        split_into_batches(tables[name], num_batches)[batch_index],
                    )
                job = build_job(inputs, warehouse, runs.get_progress(warehouse), *args)
                if batch_index >= replay_from:
                    delete_last_commit(job)
                if batch_index == num_batches - 1:
                    job.advance_clock(None)
                job.catch_up()
            return warehouse

        monkeypatch.setattr(
            inspect.getmodule(query), "run_stream", run_with_interruptions
        )
        assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)

    return check_query


@pytest.mark.parametrize("query", STREAMING_QUERIES, ids=name_of)
def test_results_are_unaffected_by_batch_boundaries_restarts_and_replays(
    interrupted, query
):
    interrupted(query, num_batches=3, replay_from=2)


@pytest.mark.parametrize(
    "query",
    [
        sales.stream_payment_allocation,
        sales.stream_unmatched_orders,
        orders.stream_payment_timeouts,
        devices.stream_device_sessions,
    ],
    ids=name_of,
)
def test_state_table_compaction_preserves_results_across_replays(
    interrupted, monkeypatch, query
):
    monkeypatch.setitem(KeyedTable.__init__.__kwdefaults__, "fan_in", 2)
    interrupted(query, num_batches=5, replay_from=1)
