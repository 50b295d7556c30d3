"""Dashboard queries over the warehouse tables, which can run while jobs are writing to them."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null
from tillhouse.functions.people import UserLabels
from tillhouse.functions.times import day_of
from tillhouse.operators import brands, dashboard, revenue, search
from tillhouse.operators.changes import DELETE
from tillhouse.operators.dimensions import TRADEMARK
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.orders import YES
from tillhouse.streaming.intake import LOG_SPLIT
from tillhouse.warehouse import Warehouse


def headline(warehouse: Warehouse, day: date) -> DataFrame:
    """Return a day's KPIs: active devices, new devices and revenue."""
    return dashboard.compute_daily_kpis(
        warehouse.dau_index.read(), warehouse.sales(), day
    )


def day_figures(
    warehouse: Warehouse, day: date, metrics: Sequence[str] = dashboard.HOURLY_METRICS
) -> DataFrame:
    """Return a day's total and hourly active devices or revenue, reading only that day's partition."""
    return dashboard.compute_day_metrics(
        warehouse.dau_index.read(), warehouse.sales(), day, metrics
    )


def compare_hours(
    warehouse: Warehouse, day: date, metrics: Sequence[str] = dashboard.HOURLY_METRICS
) -> DataFrame:
    """Return hourly active devices or revenue for ``day`` and the previous day."""
    dau_index = warehouse.dau_index.read()
    sales = warehouse.sales()
    return dashboard.compare_hourly_metrics(dau_index, sales, day, metrics)


def hourly_chart(
    warehouse: Warehouse, day: date, metrics: Sequence[str] = dashboard.HOURLY_METRICS
) -> DataFrame:
    """Return the day-over-day comparison for all 24 hours, filling in missing hours."""
    chart_df = dashboard.fill_missing_hours(
        compare_hours(warehouse, day, metrics), metrics
    )
    return chart_df.orderBy("metric", "hr")


def top_brands(
    warehouse: Warehouse, start: datetime, end: datetime, size: int = 10
) -> DataFrame:
    """Return the top brands by revenue from ``start`` to ``end``, inclusive.

    On compacted days, a whole hour is included if it starts within the range. Brand names come from
    the current brand dimension where available, falling back to a name recorded with the sales.
    """
    ranked_df = brands.top_brands(warehouse.brand_stats.read(), start, end, size)
    brand_dim = (
        warehouse.dimensions()
        .read(TRADEMARK)
        .selectExpr("id AS trademark_id", "struct(tm_name) AS brand")
    )
    brand_name = F.when(F.col("brand").isNull(), F.col("trademark_name")).otherwise(
        F.col("brand.tm_name")
    )
    enriched_df = lookup_join(ranked_df, brand_dim, "trademark_id").withColumn(
        "trademark_name", brand_name
    )
    return enriched_df.select(*ranked_df.columns).sort("rank_no")


def sales_map(warehouse: Warehouse) -> DataFrame:
    """Return units sold and revenue per province."""
    return revenue.units_and_amount(warehouse.order_wide.read(), "province_name")


def find_sales(
    warehouse: Warehouse,
    labels: UserLabels,
    day: date,
    keyword: str = "",
    page: int = 1,
    size: int = 10,
) -> DataFrame:
    """Return one page of a day's order lines matching a keyword, with buyer details and the match count."""
    matches = _read_matching_lines(warehouse, day, keyword)
    return search.paginate_lines(matches, warehouse.dimensions(), labels, page, size)


def sales_by_buyer(
    warehouse: Warehouse, labels: UserLabels, day: date, keyword: str = ""
) -> DataFrame:
    """Aggregate a day's order lines matching a keyword by buyer age band and gender."""
    return search.compute_buyer_facets(
        _read_matching_lines(warehouse, day, keyword), warehouse.dimensions(), labels
    )


def current_orders(warehouse: Warehouse) -> DataFrame:
    """Return the latest record for each mirrored order, excluding deleted orders."""
    return (
        warehouse.order_mirror.current()
        .where(~F.col("op").eqNullSafe(DELETE))
        .drop("op")
    )


def order_milestones(warehouse: Warehouse) -> DataFrame:
    """Return each order's latest status and its payment, cancellation, completion and refund timestamps."""
    return warehouse.order_lifecycle.current().drop("seq")


def device_sessions(warehouse: Warehouse) -> DataFrame:
    """Return each device's sessions, including open ones."""
    return warehouse.device_sessions.current().drop("weight")


def get_documents(warehouse: Warehouse, ids: DataFrame | Sequence[int]) -> DataFrame:
    """Return the indexed documents with the given ids."""
    return search.fetch_documents(warehouse.documents.current(), ids)


def find_documents(
    warehouse: Warehouse,
    text: str,
    actor: str,
    direction: str = "desc",
    offset: int = 0,
    size: int = 20,
) -> DataFrame:
    """Return a score-ordered page of documents matching ``actor`` and any term of ``text``, with highlights."""
    documents = warehouse.documents.current()
    return search.search_documents(documents, text, actor, direction, offset, size)


def daily_overview(warehouse: Warehouse) -> DataFrame:
    """Return daily totals for each layer. Order and brand amounts reconcile once all stages have caught up."""
    one = F.lit(1)
    layer_dfs = [
        warehouse.log_archive.read().select(
            F.col("archive_day").alias("dt"), one.alias("logs")
        ),
        warehouse.dau_index.read().select("dt", one.alias("dau")),
        warehouse.order_index.read().select(
            F.col("create_date").alias("dt"),
            one.alias("orders"),
            (F.col("if_first_order") == YES).cast("int").alias("first_orders"),
        ),
        warehouse.order_wide.read().select(
            "dt",
            one.alias("sold_lines"),
            F.col("final_detail_amount").alias("order_amount"),
        ),
        warehouse.brand_stats.read().select(
            "dt", F.col("amount").alias("brand_amount")
        ),
    ]
    count_cols = ("logs", "dau", "orders", "first_orders", "sold_lines")
    return (
        union_all(layer_dfs)
        .groupBy("dt")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("order_amount", "brand_amount")
            ),
        )
    )


def rows_set_aside(warehouse: Warehouse) -> DataFrame:
    """Count quarantined and late rows by job, arrival date and reason."""

    def read_quarantined(job: str) -> DataFrame:
        quarantined_df = warehouse.quarantine(job).read()
        return quarantined_df.select(
            F.lit(job), day_of("arrived_at"), "reason", F.lit(1)
        )

    def read_late_counts(job: str) -> DataFrame:
        counts = warehouse.late_logs(job).read()
        return counts.select(F.lit(job), "received_day", F.lit("too_late"), "log_count")

    jobs = (warehouse.root / "quarantine").names() or [LOG_SPLIT]
    dfs = [
        *map(read_quarantined, jobs),
        *map(read_late_counts, (warehouse.root / "late_logs").names()),
    ]
    combined_df = union_all(df.toDF("job", "dt", "reason", "row_count") for df in dfs)
    return combined_df.groupBy("job", "dt", "reason").agg(
        F.sum("row_count").alias("row_count")
    )


def _read_matching_lines(warehouse: Warehouse, day: date, keyword: str) -> DataFrame:
    return search.filter_lines_by_keyword(
        warehouse.order_wide.read().where(F.col("dt") == day), keyword
    )
