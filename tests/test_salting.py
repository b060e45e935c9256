import pytest
from pyspark.sql.functions import count, spark_partition_id

from stopgauge.salting import SaltedGroups
from stopgauge.session import temporary_settings
from tests.compare import assert_same_rows

GROUPS = SaltedGroups(["key"], dealt_by=["id"])


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with a third of its rows on one key, plus null keys and duplicate rows."""
    ids_df = spark.range(9000).union(spark.range(50))
    return ids_df.selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 != 1 THEN id DIV 2 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, how):
    salted_df = GROUPS.join(
        rows, GROUPS.aggregate(rows, count=count("*")).where("count > 1"), how
    )
    unsalted_df = rows.join(rows.groupBy("key").count().where("count > 1"), "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_same_rows(salted_df, unsalted_df.collect())


def test_salting_distributes_hot_key_across_partitions(spark, rows):
    shuffle_join_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
    }
    with temporary_settings(spark, shuffle_join_settings):
        partition_ids = (
            GROUPS.with_totals(rows, count=count("*"))
            .select(spark_partition_id())
            .toPandas()
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.06
