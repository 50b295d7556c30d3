"""Queries on revenue: by time, by region, by product and for the dashboard."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import batch, live, serving
from tillhouse.operators import dashboard, devices, logs, revenue
from tillhouse.operators.dimensions import Dimensions
from tillhouse.operators.sales import OrderHistory
from tillhouse.plans import settings
from tillhouse.plans.runs import run_batch, run_stream
from tillhouse.plans.settings import REPORT_DAY
from tillhouse.sources.inputs import ShopInputs


def order_amount_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, line count and allocated revenue per day."""
    sales_df = OrderHistory(ShopInputs(spark, data_dir)).sales()
    return revenue.daily_totals(sales_df).withColumnRenamed("amount", "sum_amount")


def order_amount_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocated revenue per hour."""
    sales_df = OrderHistory(ShopInputs(spark, data_dir)).sales()
    return revenue.hourly_totals(sales_df).selectExpr("dt", "hr", "amount AS am")


def revenue_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily allocated revenue by current order outcome, such as paid, refunded or cancelled."""
    current_orders_df = serving.current_orders(
        run_batch(spark, data_dir, batch.mirror_orders)
    )
    return revenue.net_totals(
        OrderHistory(ShopInputs(spark, data_dir)).sales(), current_orders_df
    )


def province_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and allocated revenue per province."""
    inputs = ShopInputs(spark, data_dir)
    sales_df = Dimensions.exported(inputs).with_province(OrderHistory(inputs).sales())
    return revenue.units_and_amount(sales_df, "province_name")


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue in each leaf category."""
    inputs = ShopInputs(spark, data_dir)
    dimensions = Dimensions.exported(inputs)
    sales_df = dimensions.with_sku_columns(
        OrderHistory(inputs).sales(), "category3_id", "spu_id"
    )
    top_products_df = revenue.top_products(sales_df, settings.TOP_PRODUCTS)
    return dimensions.with_spu_name(
        dimensions.with_category_name(top_products_df)
    ).select(
        "category3_id",
        "rank_no",
        "category3_name",
        "spu_id",
        "spu_name",
        "sku_num",
        "amount",
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of order count, units and revenue over province, age group, gender and brand."""
    inputs = ShopInputs(spark, data_dir)
    dimensions = Dimensions.exported(inputs)
    sales_df = dimensions.with_sku_columns(OrderHistory(inputs).sales(), "tm_id")
    sales_df = dimensions.with_user(
        dimensions.with_province(sales_df), settings.USER_LABELS
    )
    return revenue.cube(
        sales_df, ["province_name", "user_age_group", "user_gender"], "tm_id"
    )


def holiday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order totals with the holiday calendar and a week-over-week comparison."""
    inputs = ShopInputs(spark, data_dir)
    return revenue.over_calendar(
        OrderHistory(inputs).orders(), inputs.table("holiday_year")
    )


def realtime_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report day's KPIs: active devices, new devices and revenue."""
    inputs = ShopInputs(spark, data_dir)
    sales_df = OrderHistory(inputs).created_on(REPORT_DAY).sales()
    return dashboard.compute_daily_kpis(
        logs.get_launches(inputs.table("app_log")), sales_df, REPORT_DAY
    )


def hourly_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly active devices and revenue for the report day and the previous day."""
    inputs = ShopInputs(spark, data_dir)
    sales_df = (
        OrderHistory(inputs)
        .created_on(REPORT_DAY - timedelta(days=1), REPORT_DAY)
        .sales()
    )
    device_days_df = devices.get_active_device_days(
        logs.get_launches(inputs.table("app_log"))
    )
    return dashboard.compare_hourly_metrics(device_days_df, sales_df, REPORT_DAY)


def hourly_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ``hourly_compare`` to one column per day, zero-filling missing hours for charting."""
    return dashboard.fill_missing_hours(hourly_compare(spark, data_dir))


def stream_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's cumulative order count and amount after every 5-second slot."""
    return run_stream(spark, data_dir, live.running_revenue).running_revenue.current()


def canal_to_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline on the raw multi-row Canal feed and return hourly revenue."""
    warehouse = run_stream(spark, data_dir, live.hourly_revenue_chain)
    return revenue.hourly_totals(warehouse.allocated_lines.read())


def warehouse_live_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all streaming jobs, chained through their topics, and summarize each layer by day."""
    return serving.daily_overview(
        run_stream(spark, data_dir, live.whole_warehouse, settings.USER_LABELS)
    )
