"""Helpers for running a job once over an input directory, writing to a new warehouse."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tillhouse.session import new_scratch_path
from tillhouse.sources.inputs import ShopInputs
from tillhouse.streaming.progress import Progress
from tillhouse.streaming.runtime import Job
from tillhouse.warehouse import Warehouse


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the session's shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def get_progress(warehouse: Warehouse) -> Progress:
    """Return the streaming progress store for a one-off run."""
    return Progress(warehouse.root / "progress")


def run_batch(
    spark: SparkSession, data_dir: str, job: Callable, *args: object
) -> Warehouse:
    """Run a batch job and return the warehouse that it wrote."""
    warehouse = create_warehouse(spark)
    job(ShopInputs(spark, data_dir), warehouse, *args)
    return warehouse


def run_stream(
    spark: SparkSession, data_dir: str, job_factory: Callable[..., Job], *args: object
) -> Warehouse:
    """Run a streaming job over all available input and return the warehouse that it wrote."""
    warehouse = create_warehouse(spark)
    run_single_pass(
        job_factory(
            ShopInputs(spark, data_dir), warehouse, get_progress(warehouse), *args
        )
    )
    return warehouse


def run_single_pass(job: Job) -> None:
    """Run the job in one pass, equivalent to ``Job.finish`` when each stream reads all files at once."""
    job.advance_clock(None)
    job.catch_up()
