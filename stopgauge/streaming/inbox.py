"""Read a landing directory as a streaming source and start queries on it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopgauge.sources.namespace import Namespace
from stopgauge.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Inbox:
    """A landing directory for incoming Parquet files.

    Without a trigger ``interval`` such as ``"1 minute"``, a query processes the available files and stops.
    """

    path: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read incoming files as a streaming DataFrame, using the raw table's declared schema."""
        reader = spark.readStream.schema(SCHEMAS[table_name])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        target: Namespace,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to ``write_batch``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.queryName(f"{target.name}_{name}")
            .option("checkpointLocation", f"{target.folder}/_checkpoints/{name}")
            .outputMode("update")
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )
