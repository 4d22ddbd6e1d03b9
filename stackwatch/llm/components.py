"""Compute the connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.lookups import join_skewed
from stackwatch.llm.plumbing import prepare_workers
from stackwatch.sources.scratch import materialize

_EDGE_SCHEMA = "node long, parent long"


def connected_components(input_df: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge to another node, with the smallest node in its component as ``root``.

    ``input_df`` is an edge list with two long columns. Each iteration contracts the components within each
    partition, repartitions by node to merge each node's parents, and points nodes at their grandparents (pointer
    jumping). The children of a high-degree node are never collected into a single task.
    """
    prepare_workers(input_df.sparkSession)
    edges_df = input_df.toDF("node", "parent")
    while True:
        forest_df = materialize(
            edges_df.mapInArrow(_contract_to_stars, _EDGE_SCHEMA)
            .repartition("node")
            .mapInArrow(_contract_to_stars, _EDGE_SCHEMA)
        )
        unconverged_df = materialize(_find_unconverged_nodes(forest_df))
        if unconverged_df.isEmpty():
            roots_df = forest_df.select("parent", "parent").distinct()
            return forest_df.union(roots_df).toDF("node", "root")
        joined_df = join_skewed(forest_df, unconverged_df, ["parent"], ["node"], "left")
        edges_df = joined_df.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _find_unconverged_nodes(forest_df: DataFrame) -> DataFrame:
    """Return the nodes with multiple parents, or with both a parent and children. A star forest has none."""
    children_df = forest_df.select(
        F.col("node").alias("parent"), F.col("parent").alias("above")
    )
    parents_df = forest_df.select("parent", F.lit(None).cast("long").alias("above"))
    return (
        children_df.union(parents_df)
        .groupBy("parent")
        .agg(
            F.min("above").alias("grandparent"),
            F.count("above").alias("parents"),
            F.count_if(F.isnull("above")).alias("uses"),
        )
        .filter("parents > 1 OR (parents = 1 AND uses > 0)")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    edges = [np.column_stack([batch["node"], batch["parent"]]) for batch in batches]
    if edges:
        nodes, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        parents = nodes[
            merge_groups(np.arange(len(nodes)), endpoints[::2], endpoints[1::2])
        ]
        yield pa.record_batch(
            {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}
        )


def merge_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of each ``left``/``right`` pair using vectorized union-find.

    ``roots`` maps each item to the smallest member of its group before the merge. Returns an updated copy.
    """
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
