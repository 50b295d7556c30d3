"""Helpers for reading tables, materializing intermediate results and building literal DataFrames."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import materialize, recording_scratch, session_settings
from tillhouse.sources.folders import Folder, cleanup_paths

_MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and let Spark clean up its shuffle files."""
    with session_settings(df.sparkSession, _MATERIALIZE_SETTINGS):
        return materialize(df, name)


def run_stages(
    df: DataFrame, stages: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Run named stages in order, materializing the output of each.

    Once a stage's output is written, its intermediate tables and the previous output are deleted,
    so the scratch directory holds data for at most two stages. The input is never modified or deleted.
    """
    previous_paths = []
    for name, stage in stages:
        with recording_scratch() as written_paths:
            df = store(stage(df), name)
        cleanup_paths(
            [
                Folder(df.sparkSession, path)
                for path in previous_paths + written_paths[:-1]
            ]
        )
        previous_paths = written_paths[-1:]
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan. Unlike ``createDataFrame``, this does not need Python on executors."""
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(
        f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(values))
