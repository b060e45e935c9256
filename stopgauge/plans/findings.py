"""Reporting of invalid input. Findings are unbounded, so they are written to a table and only summarized in the log."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopgauge.operators.zones import unreadable_geometries
from stopgauge.plans.model import STAGED, ZONES, ServiceModel
from stopgauge.plans.quality import malformed_values
from stopgauge.session import map_concurrently
from stopgauge.sources.namespace import Namespace

log = logging.getLogger(__name__)

MALFORMED_VALUES = "malformed_values"
UNREADABLE_GEOMETRIES = "unreadable_geometries"

MAX_LOGGED_EXAMPLES = 20


def record_findings(target: Namespace, name: str, findings: DataFrame) -> int:
    """Publish the findings as table ``name``, log a warning if there are any, and return their count."""
    count = target.replace(name, findings)
    if count:
        log_findings(
            target[name],
            f"{count} findings, all in {target.name}.{name} at {target.receipt(name).path}",
        )
    return count


def record_staging_findings(
    model: ServiceModel, target: Namespace, relations: Iterable[str] = STAGED
) -> None:
    """Publish every malformed value and unreadable geometry that the given staging relations convert to null."""
    relations, findings = list(relations), {}
    if any(STAGED[name].typed for name in relations):
        findings[MALFORMED_VALUES] = malformed_values(model, relations)
    if ZONES in relations:
        findings[UNREADABLE_GEOMETRIES] = unreadable_geometries(model[ZONES])
    map_concurrently(
        target.spark,
        lambda name: record_findings(target, name, findings[name]),
        findings,
    )


def log_findings(findings: DataFrame, message: str) -> None:
    """Log a sample of the findings, if any, after a ``message`` saying where the full set is stored."""
    examples = [
        ", ".join(f"{column}={value!r}" for column, value in finding.asDict().items())
        for finding in findings.take(MAX_LOGGED_EXAMPLES)
    ]
    if examples:
        log.warning("%s; for example:\n  %s", message, "\n  ".join(examples))


def log_finding_counts(
    findings: DataFrame, location: str, *group_columns: str
) -> dict[tuple, int]:
    """Log and return finding counts by ``group_columns``, which must have low cardinality."""
    counts = {
        row[:-1]: row[-1]
        for row in findings.groupBy(*group_columns).agg(F.count("*")).collect()
    }
    for group_key, count in sorted(counts.items()):
        log.warning("%s: %d findings, all in %s", " ".join(group_key), count, location)
    return counts
