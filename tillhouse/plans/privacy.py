"""Queries on user data erasure in the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.jobs import batch, live, upkeep
from tillhouse.operators import erasure
from tillhouse.operators.dimensions import USER
from tillhouse.operators.joins import union_all
from tillhouse.plans.runs import create_warehouse, get_progress
from tillhouse.plans.settings import USER_LABELS
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import ShopInputs


def user_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted users from four tables and summarize erased and remaining data by table and day."""
    inputs = ShopInputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    run_concurrently(
        spark,
        lambda: live.dimension_updates(
            inputs, warehouse, get_progress(warehouse), [USER]
        ).catch_up(),
        lambda: live.log_intake(inputs, warehouse, get_progress(warehouse))
        .only("log_archive")
        .catch_up(),
        lambda: batch.rebuild_dau_index(inputs, warehouse),
        lambda: batch.rebuild_order_wide(inputs, warehouse, USER_LABELS),
    )
    erased_counts_df = upkeep.erase_users(
        warehouse, erasure.get_deleted_users(inputs.table("db_changes"))
    )
    remaining_dfs = (
        erasure.with_owner(table.by_day()).withColumns(
            {"table_name": F.lit(table.folder.name), "stored": F.lit(1)}
        )
        for table in warehouse.erasable_tables()
    )
    has_amounts = F.col("table_name") == warehouse.order_wide.folder.name
    return (
        union_all([erased_counts_df.dropna(subset="erased_count"), *remaining_dfs])
        .groupBy("table_name", "dt")
        .agg(
            F.coalesce(F.sum("erased_count"), F.lit(0)).alias("erased_count"),
            F.count("stored").alias("row_count"),
            F.count_distinct("owner").alias("user_count"),
            F.when(has_amounts, total("final_detail_amount")).alias("amount"),
        )
    )
