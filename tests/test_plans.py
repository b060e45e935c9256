"""Physical plan checks for scalability properties that query results alone cannot verify."""

import re

import pytest
from pyspark.sql import DataFrame

from stopgauge.frames import repartition_with_skew, prepare_skew_join
from stopgauge.plans.model import ASSIGNMENTS, STOP_SERVICE, ZONE_SERVICE, ServiceModel
from stopgauge.queries import geometry, quality, warehouse, zones
from stopgauge.session import temporary_settings
from stopgauge.sources.keyed_table import KeyedTable
from stopgauge.sources.scratch import materialize_lookup
from tests.builders import write_tables


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query) -> str:
        result: DataFrame = query(spark, str(data_root / "sf0.001"))
        capsys.readouterr()
        result.explain()
        return capsys.readouterr().out

    return explain


def test_stop_report_scans_three_stop_times_columns_once_without_parsing_times(plan_of):
    plan = plan_of(warehouse.service_by_stop)
    scans = re.findall(r"ReadSchema: struct<(.*departure_time.*)>", plan)
    assert scans == ["trip_id:string,departure_time:string,stop_id:string"]
    assert "IsNotNull(departure_time)" in plan
    assert "substring_index" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        warehouse.service_by_zone,
        geometry.overlapping_zones,
    ],
)
def test_spatial_joins_are_equi_joins_and_use_python_only_to_decode_zones(
    plan_of, query
):
    plan = re.sub(
        r"ArrowEvalPython \[_decode_batch\(geometry#\d+\)#\d+\]", "", plan_of(query)
    )
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_points_probe_only_grid_levels_containing_zones(plan_of):
    grid_match = re.search(
        r"Generate inline\((\[\[.*?\]\])\)", plan_of(warehouse.assign_stops_to_zones)
    )
    assert grid_match[1] == "[[1024.0,1],[8192.0,2]]"


def test_coordinate_projection_is_evaluated_once_per_stop(plan_of):
    assert plan_of(warehouse.assign_stops_to_zones).count("ATAN2") == 2


def test_relationship_checks_aggregate_before_joining_without_broadcast(plan_of):
    plan = plan_of(quality.check_relationships)
    assert "Broadcast" not in plan
    assert "partial_count" not in plan.partition("Join")[0]


def test_quality_report_does_not_broadcast(plan_of):
    assert "Broadcast" not in plan_of(quality.quality_report)


def test_zone_totals_do_not_broadcast_materialized_stops_even_with_small_files(plan_of):
    def build_from_materialized(spark, folder: str) -> DataFrame:
        return ServiceModel.of_folder(spark, folder).materialize(
            ASSIGNMENTS, STOP_SERVICE
        )[ZONE_SERVICE]

    assert "Broadcast" not in plan_of(build_from_materialized)


def test_top_stops_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(zones.top_stops_by_municipality)
    )


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_read_keys_broadcasts_keys_only_within_size_limit(
    spark, target, plan_of, max_bytes, join
):
    table = KeyedTable(target, "keyed", ("id",))
    table.replace_keys(spark.range(100))
    keys_df = materialize_lookup(spark.range(3), "keys", max_bytes)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(lambda *_: table.read_keys(keys_df))
    assert set(
        re.findall(r"(\w+Join)(?:(?!Join).)*?keyed_changes", plan, re.DOTALL)
    ) == {join}
    assert table.read_keys(keys_df).count() == 3


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark, capsys):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(50_000).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    with temporary_settings(spark, skew_join_settings):
        joined_df = skewed_df.join(
            prepare_skew_join(skewed_df.groupBy("key").count()), "key"
        )
        assert joined_df.toArrow().num_rows == 50_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_repartition_with_skew_splits_hot_key(spark, capsys):
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        max_by_key_df = (
            repartition_with_skew(skewed_df, "key").groupBy("key").max("value")
        )
        assert max_by_key_df.toArrow().num_rows == 5_000
        max_by_key_df.explain()
    assert re.search("AQEShuffleRead.*skewed", capsys.readouterr().out)
