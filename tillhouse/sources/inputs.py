"""Readers for the shop's raw inputs, stored as one Parquet file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import INPUT_TABLES
from tillhouse.sources.folders import Folder


@dataclass(frozen=True)
class ShopInputs:
    """Reads ``<path>/<table>.parquet`` with the table's declared schema.

    ``files_per_batch`` limits the micro-batch size, so a large backlog is processed incrementally.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def table(self, name: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            self._location(name).uri
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream, oldest file first, including files that arrive later."""
        location = self._location(name)
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if location.is_file():
            # The file stream source requires a directory or a glob, so match a single file with a glob.
            location = Folder(self.spark, self.path) / f"{{{name}.parquet}}"
        return reader.parquet(location.uri)

    def check(self, *names: str) -> None:
        """Validate table schemas, raising ``ValueError`` on missing columns or type mismatches.

        Without this check Spark reads a missing column as nulls.
        """
        errors = []
        for name in names:
            actual_types = dict(
                self.spark.read.parquet(self._location(name).uri).dtypes
            )
            for field in INPUT_TABLES[name]:
                expected = field.dataType.simpleString()
                actual = actual_types.get(field.name, "missing")
                if actual != expected:
                    errors.append(
                        f"{name}.{field.name} is {actual}, expected {expected}"
                    )
        if errors:
            raise ValueError("; ".join(errors))

    def _location(self, name: str) -> Folder:
        return Folder(self.spark, self.path) / f"{name}.parquet"
