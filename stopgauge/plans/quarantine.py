"""A warehouse build that quarantines invalid rows, so they neither fail the build nor go unnoticed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from stopgauge.frames import union_all
from stopgauge.functions.wkb import is_valid_wkb
from stopgauge.operators.profiles import per_table, row_count, rows_and_departures
from stopgauge.operators.staging import StagingSpec
from stopgauge.plans.build import build_warehouse
from stopgauge.plans.findings import log_finding_counts
from stopgauge.plans.model import RELATIONS, STAGED
from stopgauge.session import run_concurrently, map_concurrently
from stopgauge.sources.namespace import Namespace
from stopgauge.sources.tables import TableSource

QUARANTINE_FINDINGS = "quarantine_findings"


def get_quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for a raw table."""
    return f"quarantined_{table}"


def build_with_quarantine(raw: TableSource, target: Namespace) -> DataFrame:
    """Build the warehouse, excluding rows with a malformed value or an unreadable geometry.

    Each raw table's valid rows are written to ``target`` under the same name, and its invalid rows,
    unchanged, to ``quarantined_NAME``. ``quarantine_findings`` has one row per invalid value, with geometry
    hex-encoded. Returns each relation's row count, departure total, quarantined row count and finding count.
    """
    for spec in STAGED.values():
        spec.require_columns(raw[spec.source])

    def quarantine_invalid_rows(relation: str) -> DataFrame:
        spec = STAGED[relation]
        raw_df = raw[spec.source]
        is_invalid = size(_build_findings_column(spec)) > 0
        run_concurrently(
            target.spark,
            lambda: target.replace(
                get_quarantine_table_name(spec.source), raw_df.filter(is_invalid)
            ),
            lambda: target.replace(spec.source, raw_df.filter(~is_invalid)),
        )
        return target[get_quarantine_table_name(spec.source)]

    quarantined = map_concurrently(target.spark, quarantine_invalid_rows, STAGED)
    findings = union_all(
        df.select(
            lit(name).alias("relation"),
            lit(STAGED[name].source).alias("table_name"),
            inline(_build_findings_column(STAGED[name])),
        )
        for name, df in quarantined.items()
    )
    target.replace(QUARANTINE_FINDINGS, findings)
    log_finding_counts(
        target[QUARANTINE_FINDINGS],
        f"{target.name}.{QUARANTINE_FINDINGS}",
        "table_name",
        "column_name",
    )
    build_warehouse(target, target)
    return (
        per_table(target, RELATIONS, rows_and_departures, "relation")
        .join(
            per_table(quarantined, STAGED, row_count).toDF(
                "relation", "quarantined_rows"
            ),
            "relation",
            "left",
        )
        .join(
            target[QUARANTINE_FINDINGS]
            .groupBy("relation")
            .agg(count("*").alias("findings")),
            "relation",
            "left",
        )
        .fillna(0, ["quarantined_rows", "findings"])
    )


def _build_findings_column(spec: StagingSpec) -> Column:
    """Build an array of (``column_name``, ``raw_value``) for invalid values in rows that pass the staging filter."""
    validations = [
        (name, parser.is_malformed(name), col(name))
        for name, parser in spec.typed.items()
    ]
    if "geometry" in spec.columns:
        validations.append(("geometry", ~is_valid_wkb("geometry"), F.hex("geometry")))
    findings = (
        when(
            expr(spec.keep) & is_invalid,
            struct(lit(name).alias("column_name"), value.alias("raw_value")),
        )
        for name, is_invalid, value in validations
    )
    return array_compact(
        array(*findings).cast("array<struct<column_name: string, raw_value: string>>")
    )
