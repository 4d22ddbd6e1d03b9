"""Exact set similarity self-join under the Jaccard distance, using recursive Voronoi partitioning.

Each step compares a region's members with a few pivots. This finds all edges of the pivots, which are then removed.
The other members are assigned to the cell of their nearest centre, and replicated to each earlier cell whose window
they fall into. By the triangle inequality any two similar sets then share a cell, and each cell becomes a region in
the next step. Regions too large for one task are split with Spark, and the rest are each finished within a task.

Members have the columns ``region``, ``node``, ``oddness`` (lower is a better pivot) and distinct ``shingles``. When
only connected components are needed, sets already known to be connected are not compared again, so a cluster of near
duplicates costs about one comparison per member and pivot.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.batches import group_into_lists, counts_to_offsets, to_struct_array
from stackwatch.llm.components import merge_groups
from stackwatch.llm.lookups import join_skewed
from stackwatch.operators.relational import union_all
from stackwatch.sources.scratch import materialize

TASK_WEIGHT_CONF_KEY = "spark.stackwatch.corpus.regionWeight"

# A set's weight is its shingle count plus a fixed overhead, which also bounds the number of sets per task.
_DEFAULT_TASK_WEIGHT, _SET_WEIGHT = 1_000_000, 500
_SLICES_PER_TASK = 16
_N_PIVOTS = 8
# Cell 0 has a virtual centre at this distance from every set, and holds the sets that are not near any pivot.
_OUTER_DISTANCE = 0.5
# A split is used only if its cells hold at most this fraction of the pairs in their region.
_MAX_SPLIT_COST_RATIO = 0.7
_FLOAT_TOLERANCE = 1e-9
_EDGE_SCHEMA = "node long, other long, similarity double"
_ASSIGNMENT_SCHEMA = """region long, node long, oddness long, shingles array<long>, known long, cells array<long>,
    links array<struct<other: long, similarity: double>>"""


@dataclass(frozen=True)
class RegionJoin:
    """Find edges between sets whose similarity is at least ``percent``.

    All edges are returned, unless ``spanning`` is set, in which case only enough to connect each component.
    """

    percent: int
    spanning: bool

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges (``node``, ``other``, ``similarity``) for materialized ``members``, possibly with duplicates."""
        max_task_weight = int(
            members.sparkSession.conf.get(
                TASK_WEIGHT_CONF_KEY, str(_DEFAULT_TASK_WEIGHT)
            )
        )
        members = members.withColumns({"known": F.col("node"), "final": F.lit(False)})
        edges = []
        while True:
            region_stats = members.groupBy("region").agg(
                F.count("*").alias("uses"),
                F.sum(_estimate_set_weight()).alias("weight"),
                (
                    (F.sum(_estimate_set_weight()) > max_task_weight)
                    & ~F.bool_or("final")
                ).alias("large"),
                (F.min("known") < F.max("known")).alias("open"),
            )
            region_stats = materialize(region_stats.filter("open"))
            members_with_stats = join_skewed(
                members, region_stats, ["region"], ["node"]
            )
            small_regions = members_with_stats.filter("NOT large").select(
                "region", "node", "oddness", "known", "shingles"
            )
            edges.append(
                small_regions.groupBy("region").applyInArrow(
                    lambda region: self._finish(region), _EDGE_SCHEMA
                )
            )
            if region_stats.filter("large").isEmpty():
                return union_all(edges)
            assigned = materialize(
                self._assign(members_with_stats.filter("large"), max_task_weight)
            )
            edges.append(assigned.select("node", F.inline("links")))
            members = materialize(
                _split_regions(assigned.filter(F.size("cells") > 0), max_task_weight)
            )

    def _compare(
        self, sets: list[np.ndarray], pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each set's similarity to each pivot, a mask of the matching pairs, and a mask of its cells."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        intersection = np.empty((len(sets), len(pivots)), np.int64)
        for column, pivot in enumerate(pivots):
            in_pivot = np.zeros(shingles.max() + 1, bool)
            in_pivot[sets[pivot]] = True
            intersection[:, column] = np.add.reduceat(
                in_pivot[shingles], counts_to_offsets(sizes)[:-1], dtype=np.int64
            )
        union = sizes[:, None] + sizes[pivots] - intersection
        is_match = 100 * intersection >= self.percent * union
        is_match[pivots] &= pivots[:, None] > pivots
        distance, centres = 1 - intersection / union, []
        for column, pivot in enumerate(pivots):
            if (distance[pivot, centres] > _OUTER_DISTANCE).all():
                centres.append(column)
        centre_distances = np.column_stack(
            [np.full(len(sets), _OUTER_DISTANCE), distance[:, centres]]
        )
        # Across an edge, the distance to a centre changes by at most the join radius. For cell 0 it is constant.
        window = (1 - self.percent / 100) * np.array(
            [1] + [2] * len(centres)
        ) + _FLOAT_TOLERANCE
        cells = centre_distances <= centre_distances.min(axis=1, keepdims=True) + window
        cells &= np.arange(len(window)) <= centre_distances.argmin(axis=1)[:, None]
        cells[pivots] = False
        return intersection / union, is_match, cells

    def _finish(self, members: pa.Table) -> pa.Table:
        """Run the recursion to completion on a region that fits in one task."""
        members = members.sort_by([("oddness", "ascending"), ("node", "ascending")])
        nodes = members["node"].to_numpy()
        sets = _encode_shingle_sets(members)
        components = _get_known_components(members)
        pending = [np.arange(len(nodes))]
        edges = [(nodes[:0], nodes[:0], np.empty(0))]
        while pending:
            region = pending.pop()
            if len(region) < 2 or not len(
                pivots := _outside_largest_component(components[region])[:_N_PIVOTS]
            ):
                continue
            similarity, is_match, cells = self._compare(
                [sets[member] for member in region], pivots
            )
            rows, columns = np.nonzero(
                is_match & (components[region, None] != components[region[pivots]])
            )
            left = region[rows]
            right = region[pivots[columns]]
            edges.append((nodes[left], nodes[right], similarity[rows, columns]))
            if self.spanning:
                components = merge_groups(components, left, right)
            non_pivots = np.delete(region, pivots)
            should_split = (cells.sum(axis=0) ** 2).sum() <= len(non_pivots) ** 2
            pending += (
                [region[cell] for cell in cells.T] if should_split else [non_pivots]
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*edges)],
            ["node", "other", "similarity"],
        )

    def _assign(self, members: DataFrame, max_task_weight: int) -> DataFrame:
        """Run one step on large regions: hash-partition each into slices and replicate its pivots to every slice."""
        n_slices = F.ceil(F.col("weight") * _SLICES_PER_TASK / max_task_weight).alias(
            "slices"
        )
        members = members.select(
            "region", "node", "oddness", "known", "shingles", n_slices
        )
        member_hash = F.xxhash64("region", "node")
        best_pivot = F.min_by(F.struct("*"), F.struct("oddness", member_hash)).alias(
            "best"
        )
        pivots = members.groupBy("region", F.pmod(member_hash, _N_PIVOTS)).agg(
            best_pivot
        )
        pivots = pivots.select("best.*").withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        sliced = members.withColumn(
            "slice", F.pmod(F.xxhash64("node"), F.col("slices"))
        )
        combined = pivots.withColumn("is_pivot", F.lit(True)).unionByName(
            sliced.withColumn("is_pivot", F.lit(False))
        )
        return combined.groupBy("region", "slice").applyInArrow(
            lambda rows: self._assign_slice(rows), _ASSIGNMENT_SCHEMA
        )

    def _assign_slice(self, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("is_pivot", "descending"), ("node", "ascending")])
        nodes = rows["node"].to_numpy()
        pivots = np.flatnonzero(rows["is_pivot"])
        similarity, is_match, cells = self._compare(_encode_shingle_sets(rows), pivots)
        cells[np.isin(nodes, nodes[pivots])] = False
        left, right = np.nonzero(is_match & (nodes[:, None] != nodes[pivots]))
        components = rows["known"].to_numpy()
        if self.spanning:
            components = components[
                merge_groups(_get_known_components(rows), left, right)
            ]
        row_idx, cell_ids = np.nonzero(cells)
        computed_cols = {
            "known": components,
            "cells": group_into_lists(cell_ids, row_idx, len(nodes)),
            "links": group_into_lists(
                to_struct_array(other=nodes[right], similarity=similarity[left, right]),
                left,
                len(nodes),
            ),
        }
        passthrough_cols = {
            name: rows[name] for name in ("region", "node", "oddness", "shingles")
        }
        return pa.table(passthrough_cols | computed_cols)[len(pivots) :]


def _estimate_set_weight() -> Column:
    return F.size("shingles") + _SET_WEIGHT


def _encode_shingle_sets(members: pa.Table) -> list[np.ndarray]:
    shingle_lists = members["shingles"].combine_chunks()
    codes = shingle_lists.flatten().dictionary_encode().indices.to_numpy()
    return np.split(codes, np.cumsum(shingle_lists.value_lengths())[:-1])


def _get_known_components(members: pa.Table) -> np.ndarray:
    """Return, for each member, the index of the first member of its known connected component."""
    _, first_idx, inverse = np.unique(
        members["known"].to_numpy(), return_index=True, return_inverse=True
    )
    return first_idx[inverse]


def _outside_largest_component(components: np.ndarray) -> np.ndarray:
    """Return the members outside the largest known component. Every remaining edge has an endpoint among them."""
    sizes = np.bincount(components)
    return np.flatnonzero((components != sizes.argmax()) | (sizes.max() == 1))


def _split_regions(assigned: DataFrame, max_task_weight: int) -> DataFrame:
    """Reassign members to their cells, falling back to block pairs in regions that the pivots did not separate.

    The largest known component gets its own blocks, which are not paired with each other.
    """
    cell_weights = assigned.select(
        "region",
        F.explode("cells").alias("cell"),
        _estimate_set_weight().alias("weight"),
    )
    cell_weights = cell_weights.groupBy("region", "cell").agg(
        F.sum("weight").alias("weight")
    )
    split_costs = cell_weights.groupBy("region").agg(
        F.sum(F.pow("weight", 2)).alias("pairs")
    )
    components = assigned.groupBy("region", "known").agg(
        F.sum(_estimate_set_weight()).alias("weight"), F.count("*").alias("uses")
    )
    regions = components.groupBy("region").agg(
        F.sum("uses").alias("uses"),
        F.sum("weight").alias("weight"),
        F.max_by("known", F.struct("weight", "known")).alias("core"),
        F.ceil(2 * F.max("weight") / max_task_weight).alias("core_blocks"),
        F.ceil(2 * (F.sum("weight") - F.max("weight")) / max_task_weight).alias(
            "other_blocks"
        ),
    )
    plans = regions.filter("other_blocks > 0").join(split_costs, "region")
    plans = materialize(
        plans.withColumn(
            "splits", F.col("pairs") <= _MAX_SPLIT_COST_RATIO * F.pow("weight", 2)
        )
    )
    member_hash = F.xxhash64("region", "node")
    n_other_blocks = F.col("other_blocks")
    n_blocks = n_other_blocks + F.col("core_blocks")
    in_core = F.col("known") == F.col("core")
    block = F.when(
        in_core, n_other_blocks + F.pmod(member_hash, F.col("core_blocks"))
    ).otherwise(F.pmod(member_hash, n_other_blocks))
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_core, n_other_blocks).otherwise(n_blocks) - 1
    )
    block_pairs = F.transform(
        paired_blocks,
        lambda other: F.least(block, other) * n_blocks + F.greatest(block, other),
    )
    reassigned = join_skewed(assigned, plans, ["region"], ["node"])
    reassigned = reassigned.withColumn(
        "cell",
        F.explode(F.when(F.col("splits"), F.col("cells")).otherwise(block_pairs)),
    )
    region = F.xxhash64("region", "cell").alias("region")
    is_final = (~F.col("splits")).alias("final")
    return reassigned.select(region, "node", "oddness", "shingles", "known", is_final)
