"""Exact nearest-neighbour join without a search radius.

Targets are indexed in a pyramid of increasingly fine grids. Each query prunes the cells whose lower
distance bound exceeds its best upper bound (branch and bound). A query far from all targets
therefore visits only a few cells per step instead of every target within a large radius.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    floor,
    greatest,
    struct,
    when,
    zeroifnull,
)

from stopgauge.sources.scratch import materialize, materialize_with_metrics

# A step divides a cell into 2**BITS_PER_STEP rows and columns. The descent ends at the first step
# at which no cell holds more than MAX_POINTS_PER_CELL distinct points.
BITS_PER_STEP = 3
MAX_STEPS = 10
MAX_POINTS_PER_CELL = 256

# The distance to a cell's bounding box is a lower bound on the distance to its nearest target. Every
# side of that box touches a target, so the far end of a nearer side gives an upper bound.
_ACROSS = "abs(x - west), abs(x - east)"
_UP = "abs(y - south), abs(y - north)"
_DISTANCE_LOWER_BOUND = (
    "hypot(greatest(west - x, x - east, 0), greatest(south - y, y - north, 0))"
)
_DISTANCE_UPPER_BOUND = f"least(hypot(least({_ACROSS}), greatest({_UP})), hypot(greatest({_ACROSS}), least({_UP})))"


def nearest_points(
    queries: DataFrame, targets: DataFrame, label_column: str
) -> DataFrame:
    """Return the nearest target's ``label_column`` and ``distance`` for each distinct query (``x``, ``y``).

    Ties are broken by the smallest label.
    """
    targets = _assign_finest_cells(targets, label_column)
    pyramid, num_steps = _build_grid_pyramid(targets)
    candidate_cells = materialize(
        queries.selectExpr("x", "y", "0L AS cell").distinct(), "queries"
    )
    for step in range(1, num_steps + 1):
        children = pyramid.filter(F.col("step") == step)
        # Broadcast at the first step: all queries share the root cell, which has a bounded number of children.
        candidate_cells = (
            candidate_cells.join(broadcast(children) if step == 1 else children, "cell")
            .withColumn(
                "sure_of",
                F.min(expr(_DISTANCE_UPPER_BOUND)).over(Window.partitionBy("x", "y")),
            )
            .filter(f"{_DISTANCE_LOWER_BOUND} <= sure_of")
            .selectExpr("x", "y", "child AS cell")
        )
    candidate = struct(expr("hypot(x - tx, y - ty) AS distance"), label_column)
    return (
        candidate_cells.join(
            targets.withColumn("cell", _cell_id_at_step(str(num_steps))), "cell"
        )
        .groupBy("x", "y")
        .agg(F.min(candidate).alias("nearest"))
        .select("x", "y", f"nearest.{label_column}", "nearest.distance")
    )


def _assign_finest_cells(targets: DataFrame, label_column: str) -> DataFrame:
    """Deduplicate targets by position (``tx``, ``ty``) and add their ``col`` and ``row`` in the finest grid."""
    distinct_targets, bounds = materialize_with_metrics(
        targets.groupBy("x", "y")
        .agg(F.min(label_column))
        .toDF("tx", "ty", label_column),
        "targets",
        west=zeroifnull(F.min("tx")),
        south=zeroifnull(F.min("ty")),
        extent=greatest(F.max("tx") - F.min("tx"), F.max("ty") - F.min("ty")),
    )
    cell_size = (bounds["extent"] or 1.0) / (2 ** (BITS_PER_STEP * MAX_STEPS) - 1)
    col = (F.col("tx") - bounds["west"]) / cell_size
    row = (F.col("ty") - bounds["south"]) / cell_size
    return distinct_targets.withColumns({"col": floor(col), "row": floor(row)})


def _cell_id_at_step(step_sql: str) -> Column:
    """Return a target's cell id at the step given by ``step_sql``. At step 0, all targets are in cell 0."""
    shift_bits = f"({MAX_STEPS} - ({step_sql})) * {BITS_PER_STEP}"
    return expr(
        f"shiftleft(shiftright(col, {shift_bits}), 32) + shiftright(row, {shift_bits})"
    )


def _build_grid_pyramid(targets: DataFrame) -> tuple[DataFrame, int]:
    """Return the bounding box of each non-empty ``child`` per ``cell``, and the number of steps needed."""
    pyramid, metrics = materialize_with_metrics(
        targets.selectExpr("*", f"explode(sequence(1, {MAX_STEPS})) AS step")
        .groupBy("step", _cell_id_at_step("step - 1"), _cell_id_at_step("step"))
        .agg(F.min("tx"), F.max("tx"), F.min("ty"), F.max("ty"), count("*"))
        .toDF("step", "cell", "child", "west", "east", "south", "north", "points"),
        "pyramid",
        last_crowded=F.max(when(F.col("points") > MAX_POINTS_PER_CELL, F.col("step"))),
    )
    return pyramid, min((metrics["last_crowded"] or 0) + 1, MAX_STEPS)
