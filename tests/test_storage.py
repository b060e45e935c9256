"""Tests for table publishing: visibility to readers and persistence across sessions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from stopgauge.errors import StopgaugeError
from stopgauge.sources import scratch
from stopgauge.sources.keyed_table import KeyedTable
from stopgauge.sources.namespace import Namespace
from tests.builders import frame
from tests.compare import assert_same_rows


def reopen_namespace(namespace: Namespace) -> Namespace:
    """Drop the namespace's catalog entries and reopen it from storage to simulate a new session."""
    for table in namespace.spark.catalog.listTables(namespace.name):
        object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
        namespace.spark.sql(f"DROP {object_type} {namespace.qualified(table.name)}")
    return Namespace(namespace.spark, namespace.name, namespace.folder.uri)


def test_replace_supports_self_overwrite_and_schema_changes(spark, target):
    assert target.replace("numbers", spark.range(3)) == 3
    assert target.replace("numbers", target["numbers"].filter("id > 0")) == 2
    target.replace(
        "numbers", target["numbers"].withColumn("twice", col("id") * 2), run=7
    )
    assert_same_rows(
        spark.sql(f"SELECT * FROM {target.name}.numbers"), [(1, 2), (2, 4)]
    )
    assert reopen_namespace(target).receipt("numbers").notes == {"run": 7}
    superseded = target.superseded_folders()
    assert len(superseded) == 2 and all(
        Path(urlparse(folder).path).is_dir() for folder in superseded
    )


def test_version_is_superseded_only_when_no_view_references_it(spark, raw, target):
    raw.replace("numbers", spark.range(2))
    first_version_path = raw.receipt("numbers").path
    target.create_view(
        "seen",
        f"SELECT * FROM parquet.`{first_version_path}`",
        reading=(raw, "numbers"),
    )
    raw.replace("numbers", spark.range(3))
    assert reopen_namespace(raw).superseded_folders() == []
    target.replace("seen", raw["numbers"])
    assert (
        raw.superseded_folders() == [first_version_path] and target["seen"].count() == 3
    )


def test_uncommitted_versions_are_not_visible(spark, target):
    target.replace("numbers", spark.range(2))
    target.draft("numbers", spark.range(5))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        target.replace("numbers", spark.range(9).selectExpr("id DIV (8 - id) AS id"))
    assert target["numbers"].count() == reopen_namespace(target)["numbers"].count() == 2


def test_empty_table_preserves_schema(spark, target):
    assert target.replace("nothing", spark.range(0)) == 0
    assert reopen_namespace(target)["nothing"].dtypes == [("id", "bigint")]


def test_replace_does_not_overwrite_managed_table(spark, target):
    spark.range(2).write.saveAsTable(f"{target.name}.theirs")
    with pytest.raises(StopgaugeError, match="not published by this library"):
        target.replace("theirs", spark.range(5))
    assert spark.table(f"{target.name}.theirs").count() == 2
    assert "theirs" not in Namespace(spark, target.name, target.folder.uri)


def test_append_is_idempotent_for_replayed_batch(spark, target):
    target.append("log", spark.range(2), 0)
    target = reopen_namespace(target)
    target.append("log", spark.range(2), 0)
    target.append("log", spark.range(1), 1)
    assert_same_rows(target["log"], [(0, 0), (1, 0), (0, 1)])
    with pytest.raises(StopgaugeError, match="is at batch 1"):
        target.append("log", spark.range(9), 0)


def test_replace_keys_replaces_all_rows_per_key_across_compaction(spark, target):
    def make_df(*rows):
        return frame(spark, "key string, value int", rows)

    table = KeyedTable(target, "keyed", ("key",), max_batches=2)
    table.replace_keys(
        make_df(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1), ("d", 1), (None, 1))
    )
    table.replace_keys(make_df(("a", 3), (None, 2)), keys=make_df(("b",)))
    assert_same_rows(table.read(), [("a", 3), ("c", 1), ("d", 1), ("d", 1), (None, 2)])
    table.replace_keys(make_df(("a", 4)), keys=make_df(("c",)))
    expected = [("a", 4), ("d", 1), ("d", 1), (None, 2)]
    assert_same_rows(table.read(), expected)
    reopened = reopen_namespace(target)
    assert reopened.batch_ids("keyed_changes") == [2]
    assert_same_rows(reopened["keyed"], expected)


def test_intermediate_tables_are_written_to_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    shared_path = urlparse(scratch.get_shared_folder(spark)).path
    assert all(
        urlparse(file).path.startswith(shared_path)
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StopgaugeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
