"""Materialize the intermediate tables of corpus jobs in the cluster's shared checkpoint directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stopgauge.session import temporary_settings
from stopgauge.sources.scratch import materialize

_MATERIALIZE_CONF = {
    # Tables that grow with the corpus compress so well that file size is not a safe basis for broadcasting.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Shuffle files are as large as the corpus and are never read again once the result is materialized,
    # so let Spark delete them immediately instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(
    df: DataFrame, label: str, extra_conf: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df``, applying any SQL settings in ``extra_conf``, and return the stored DataFrame."""
    with temporary_settings(
        df.sparkSession, {**_MATERIALIZE_CONF, **(extra_conf or {})}
    ):
        return materialize(df, label)
