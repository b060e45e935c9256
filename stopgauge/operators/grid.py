"""Spatial joins as equi-joins on grid cells.

A join on a bounding box condition alone runs as a nested loop. Instead, each box is indexed by the
cells it intersects, and only rows that share a cell are compared.

One cell size cannot suit both a city block and a province, so the grid has multiple levels. A box
is assigned to the finest level whose cells are at least its own size, where it intersects at most
four cells. A point is looked up in one cell of each non-empty level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from stopgauge.sources.scratch import materialize_with_metrics

BOX = ("west", "south", "east", "north")


class GridLevel(NamedTuple):
    """One level of the hierarchical grid.

    Large cells hold a large share of all points, so they are salted to avoid skew: their points are
    spread over ``salts`` join keys, and the few boxes of that size are replicated for each salt.
    """

    cell_size: float
    salts: int


GRID_LEVELS_M = (
    GridLevel(128, 1),
    GridLevel(1024, 1),
    GridLevel(8192, 2),
    GridLevel(65536, 16),
)

_CELL_KEY = ["cell_size", "cell_x", "cell_y", "salt"]


@dataclass(frozen=True)
class BoxGrid:
    """A spatial index of rows with the ``BOX`` columns, each tagged with its grid level's ``cell_size``."""

    boxes: DataFrame
    ladder: tuple[GridLevel, ...]

    @classmethod
    def of(cls, boxes: DataFrame, unit_m: float = 1.0) -> BoxGrid:
        """Index and materialize boxes for reuse across joins. One coordinate unit is about ``unit_m`` metres."""
        # The coarsest level has a single cell, so its points must be spread over all shuffle partitions.
        partitions = int(boxes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        levels = [
            *(GridLevel(size / unit_m, salts) for size, salts in GRID_LEVELS_M),
            GridLevel(math.inf, partitions),
        ]
        extent = "greatest(east - west, north - south)"
        sizes = [_double_sql(level.cell_size) for level in levels]
        size_cases = " ".join(f"WHEN {extent} <= {size} THEN {size}" for size in sizes)
        boxes, metrics = materialize_with_metrics(
            boxes.selectExpr("*", f"CASE {size_cases} END AS cell_size"),
            "boxes",
            sizes=collect_set("cell_size"),
        )
        return cls(
            boxes,
            tuple(level for level in levels if level.cell_size in metrics["sizes"])
            or (levels[0],),
        )

    def join_points(self, points: DataFrame) -> DataFrame:
        """Join each point (``x``, ``y``) to every box that contains it, boundary included."""
        probes = points.selectExpr("*", f"inline({self._ladder_sql})").selectExpr(
            "* EXCEPT (salts)",
            f"{_cell_sql('x')} AS cell_x",
            f"{_cell_sql('y')} AS cell_y",
            "pmod(hash(x, y), salts) AS salt",
        )
        contains_point = "x >= west AND x <= east AND y >= south AND y <= north"
        return (
            probes.join(self._filed(), _CELL_KEY)
            .filter(contains_point)
            .drop(*_CELL_KEY)
        )

    def touching_pairs(self) -> DataFrame:
        """Return pairs of intersecting boxes as structs ``a`` and ``b``, with ``a.cell_size <= b.cell_size``.

        Pairs on the same grid level appear in both orders, and every box is paired with itself.
        """
        box_struct = f"struct({', '.join(self.boxes.columns)})"
        same_or_coarser_levels = (
            f"inline(filter({self._ladder_sql}, grid -> grid.cell_size >= cell_size))"
        )
        probes = _explode_cells(
            self.boxes.selectExpr(f"{box_struct} AS a", *BOX, same_or_coarser_levels)
        ).selectExpr(
            "a", *_CELL_KEY[:-1], f"pmod(hash({', '.join(BOX)}), salts) AS salt"
        )
        indexed_boxes = self._filed().selectExpr(f"{box_struct} AS b", *_CELL_KEY)
        # Two boxes may share several cells. Deduplicate by keeping the cell with their overlap's south-west corner.
        corner_x = "greatest(a.west, b.west)"
        corner_y = "greatest(a.south, b.south)"
        intersects_in_cell = f"""{corner_x} <= least(a.east, b.east) AND {corner_y} <= least(a.north, b.north)
            AND {_cell_sql(corner_x)} = cell_x AND {_cell_sql(corner_y)} = cell_y"""
        return (
            probes.join(indexed_boxes, _CELL_KEY)
            .filter(intersects_in_cell)
            .select("a", "b")
        )

    @property
    def _ladder_sql(self) -> str:
        level_structs = (
            f"named_struct('cell_size', {_double_sql(size)}, 'salts', {salts})"
            for size, salts in self.ladder
        )
        return f"array({', '.join(level_structs)})"

    def _filed(self) -> DataFrame:
        salt_cases = " ".join(
            f"WHEN {_double_sql(size)} THEN {salts}" for size, salts in self.ladder
        )
        indexed_boxes = _explode_cells(self.boxes).selectExpr(
            "*", f"explode(sequence(0, CASE cell_size {salt_cases} END - 1)) AS salt"
        )
        # Force a sort-merge join: Spark's size estimates ignore exploded rows and could trigger a broadcast.
        return indexed_boxes.hint("merge")


def _double_sql(value: float) -> str:
    return f"double('{value!r}')"


def _cell_sql(coordinate: str) -> str:
    return f"floor({coordinate} / cell_size)"


def _explode_cells(boxes: DataFrame) -> DataFrame:
    return boxes.selectExpr(
        "*", f"explode(sequence({_cell_sql('west')}, {_cell_sql('east')})) AS cell_x"
    ).selectExpr(
        "*", f"explode(sequence({_cell_sql('south')}, {_cell_sql('north')})) AS cell_y"
    )
