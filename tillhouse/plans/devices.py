"""App activity queries: active, new and retained devices, sessions and device-user links."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import batch, live, serving
from tillhouse.operators import devices, graphs, logs, sketches, visits
from tillhouse.operators.sales import OrderHistory
from tillhouse.plans import settings
from tillhouse.plans.runs import run_batch, run_stream
from tillhouse.sources.inputs import ShopInputs


def dau_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming DAU index: each device's first launch per day, by arrival time."""
    return run_stream(spark, data_dir, live.dau_index).dau_index.read()


def dau_first_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DAU index rebuilt in batch: each device's first launch per day, by event time."""
    return run_batch(spark, data_dir, batch.rebuild_dau_index).dau_index.read()


def dau_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices in UTC and in the shop's local time zone."""
    return devices.count_daily_active_devices(
        _load_launches(spark, data_dir), settings.REPORT_OFFSETS
    )


def dau_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices by the hour of their first launch."""
    return devices.count_hourly_active_devices(
        devices.get_active_device_days(_load_launches(spark, data_dir))
    )


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new devices per day, with a running total."""
    return devices.count_new_devices(
        devices.get_active_device_days(_load_launches(spark, data_dir))
    )


def dau_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active and new devices by area, channel and app version."""
    return devices.count_devices_by_facet(
        devices.get_first_daily_launches(_load_launches(spark, data_dir))
    )


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new devices."""
    return devices.compute_retention(
        devices.get_active_device_days(_load_launches(spark, data_dir))
    )


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion of active users to buyers, and their order amount, per day and channel."""
    orders = OrderHistory(ShopInputs(spark, data_dir)).orders()
    return devices.compute_conversion(_load_launches(spark, data_dir), orders)


def active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active devices using only the stored daily sketches."""
    warehouse = run_batch(spark, data_dir, batch.sketch_devices)
    return sketches.estimate_rolling_devices(warehouse.device_sketches.read())


def device_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to its connected component, where devices are linked by shared users."""
    return graphs.group_linked_devices(
        logs.parse_logs(ShopInputs(spark, data_dir).table("app_log"))
    )


def stream_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming hourly active device counts, corrected for launches arriving up to a day late."""
    return run_stream(spark, data_dir, live.hourly_devices).hourly_devices.current()


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's open and closed sessions from the log stream."""
    return serving.device_sessions(run_stream(spark, data_dir, live.device_sessions))


def page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visits and devices that viewed each page, and those that reached it in funnel order from home."""
    return visits.compute_page_funnel(
        logs.get_valid_logs(ShopInputs(spark, data_dir).table("app_log"))
    )


def _load_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.get_launches(ShopInputs(spark, data_dir).table("app_log"))
