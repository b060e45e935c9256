"""Read raw tables stored in a single directory as ``NAME.parquet``."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from stopgauge.errors import MissingTableError
from stopgauge.sources.schemas import SCHEMAS
from stopgauge.sources.storage import StoragePath


class TableSource(Protocol):
    """A source that maps table names to DataFrames, such as a dict, ``ParquetFolder`` or ``Namespace``."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A directory with one Parquet file or subdirectory per table.

    Tables are read with their declared schema, which avoids schema inference. Set
    ``extra_columns`` to infer the schema and read every column in the files instead.
    """

    spark: SparkSession
    folder: str
    extra_columns: bool = False

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if not StoragePath(self.spark, self.path(name)).exists():
            raise MissingTableError(f"there is no table {name} in {self.folder}")
        reader = (
            self.spark.read
            if self.extra_columns
            else self.spark.read.schema(SCHEMAS[name])
        )
        return reader.parquet(self.path(name))
