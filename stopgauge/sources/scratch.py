"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss and gives Spark accurate
size statistics, so it is broadcast only if it really is small. Each application uses its own scratch
directory, which is deleted on exit.
"""

import tempfile
import threading
import uuid
import weakref
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, struct, to_json

from stopgauge.errors import StopgaugeError
from stopgauge.session import map_concurrently
from stopgauge.sources.storage import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 << 20

_application_folders: dict[str, str] = {}
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise StopgaugeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stopgauge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory."""
    with _lock:
        shared_dir = get_shared_folder(spark)
        if shared_dir not in _application_folders:
            app_dir = StoragePath(spark, shared_dir) / f"stopgauge-{uuid.uuid4().hex}"
            app_dir.make_temporary_folder()
            _application_folders[shared_dir] = app_dir.uri
    return f"{_application_folders[shared_dir]}/{label}-{uuid.uuid4().hex[:12]}"


def write_with_metrics(rows: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Write Parquet to a new directory and return the aggregate metrics observed during the write."""
    if not metrics:
        rows.write.parquet(path)
        return {}
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(observation, *metric_columns).write.parquet(path)
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the resulting DataFrame and its aggregate metrics."""
    path = new_scratch_path(rows.sparkSession, label)
    metric_values = write_with_metrics(rows, path, **metrics)
    return _read_back(rows, path), metric_values


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the resulting DataFrame and its row count."""
    materialized_df, metric_values = materialize_with_metrics(
        rows, label, count=count("*")
    )
    return materialized_df, metric_values["count"]


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame backed by the written files."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return _read_back(rows, path)


def materialize_lookup(
    rows: DataFrame, label: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a lookup table with a join hint: broadcast up to ``max_bytes`` of JSON, else sort-merge."""
    json_size = F.sum(octet_length(to_json(struct(*rows.columns))))
    materialized_df, metric_values = materialize_with_metrics(
        rows, label, size=json_size
    )
    hinted_df = materialized_df.hint(
        "broadcast" if (metric_values["size"] or 0) <= max_bytes else "merge"
    )
    _materialized_paths[hinted_df] = _materialized_paths[materialized_df]
    return hinted_df


def materialize_concurrently(**dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(dfs.values())).sparkSession
    return list(
        map_concurrently(spark, lambda name: materialize(dfs[name], name), dfs).values()
    )


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by this module. They must not be read afterwards."""
    for df in materialized_dfs:
        StoragePath(df.sparkSession, _materialized_paths.pop(df)).delete_folder()


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df
