"""Sample sources to target weights and partition the mixture into shuffled shards.

A seeded hash gives every document a position (``place``) in [0, 1) within its source. The mixture takes a number of
full epochs of each source, plus a partial epoch up to the position at which the source's target is met. That range is
split into blocks. A tree of multivariate hypergeometric draws divides each source's exact block count among the
shards, as a global shuffle of the blocks would, and a permutation selects the specific blocks. Each shard computes
its own path through the tree, so no process ever holds the full assignment.

Planning shuffles only sizes and positions, and a large source is distributed across partitions like any other.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.batches import counts_to_offsets, mix64
from stackwatch.llm.lookups import with_join_hint
from stackwatch.llm.plumbing import unique_column_name, workspace
from stackwatch.operators.series import Series, total
from stackwatch.sources.scratch import materialize
from stackwatch.sources.tables import create_small_dataframe

_WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"
_BOUNDARY_DOCUMENTS = 128
# A shard of this many words is about 300 MB of text.
_SHARD_WORDS, _MIN_SHARDS = 50_000_000, 32
_BLOCKS_PER_SHARD = 1024
# NumPy's hypergeometric sampler requires fewer than a billion items.
_MAX_BLOCKS = 500_000_000
_FEISTEL_ROUNDS = 4
_PLAN_SCHEMA = "source string, number int, source_size long, target double, epochs int, rest double, slots long"


def allocate_word_targets(
    sizes: Sequence[int], weights: Sequence[float], total_words: float, max_epochs: int
) -> np.ndarray:
    """Allocate ``total_words`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    weights = np.array(weights, float)
    limits = max_epochs * np.array(sizes, float)
    is_capped = np.zeros(len(limits), bool)
    while True:
        targets = np.where(
            is_capped,
            limits,
            (total_words - limits[is_capped].sum())
            * weights
            / (weights[~is_capped].sum() or 1),
        )
        if not (over_limit := targets > limits).any():
            return targets
        is_capped |= over_limit


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for ``documents``, which must also have a ``source`` column. Documents are never split.

    Sizes are counts of whitespace-separated words. Null and empty texts have size zero and are never sampled. A null
    source is treated like any other, and sources without a weight are excluded. Duplicate rows (same id, source and
    text) each count, and are sampled equally often. The result is deterministic for a given seed, regardless of input
    order or partitioning.
    """

    documents: DataFrame
    seed: int
    _sizes: DataFrame
    _plan: DataFrame
    _targets: np.ndarray

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: Mapping[str | None, float],
        share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 42,
    ) -> "Mixture":
        """Plan a mixture of ``share`` times the weighted sources' word count, using each document at most ``max_epochs`` times."""
        spark = documents.sparkSession
        word_count = F.coalesce(
            F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
        ).cast("long")
        sizes_df = materialize(
            documents.select(
                "doc_id",
                "source",
                word_count.alias("size"),
                _hash_position(seed).alias("place"),
            )
        )
        sources = sorted(weights, key=lambda source: (source is None, source))
        sources_df = create_small_dataframe(
            spark,
            [{"source": source, "number": i} for i, source in enumerate(sources)],
            _PLAN_SCHEMA,
        )
        totals_df = sizes_df.groupBy("source").agg(
            F.sum("size").alias("words"), F.count_if(F.col("size") > 0).alias("rows")
        )
        word_counts, row_counts = np.zeros((2, len(sources)), np.int64)
        for stats in (
            _with_plan(totals_df, sources_df, "plan")
            .filter("plan IS NOT NULL")
            .collect()
        ):
            word_counts[stats.plan.number], row_counts[stats.plan.number] = (
                stats.words,
                stats.rows,
            )
        targets = allocate_word_targets(
            word_counts,
            [weights[source] for source in sources],
            share * word_counts.sum(),
            max_epochs,
        )
        epochs, remainders = np.divmod(targets, np.maximum(word_counts, 1))
        columns = [
            sources,
            range(len(sources)),
            word_counts,
            targets,
            epochs.astype(int),
            remainders,
            1 + row_counts // _BOUNDARY_DOCUMENTS,
        ]
        plan_df = create_small_dataframe(
            spark,
            [dict(zip(sources_df.columns, row)) for row in zip(*columns)],
            _PLAN_SCHEMA,
        )
        with workspace(spark) as folder:
            boundaries_df = _compute_last_epoch_boundaries(sizes_df, plan_df)
            return cls(
                documents,
                seed,
                sizes_df,
                materialize(
                    plan_df.join(boundaries_df, "number", "left"), folder=folder
                ),
                targets,
            )

    @property
    def default_shards(self) -> int:
        """The shard count that fits each shard in one task. It depends only on the mixture, so every cluster shards alike."""
        return max(_MIN_SHARDS, math.ceil(self._targets.sum() / _SHARD_WORDS))

    def shards(self, n_shards: int | None = None) -> DataFrame:
        """Return the sampled documents with their original columns. Each partition is one shard, in shuffled order."""
        n_shards = n_shards or self.default_shards
        draw_col = unique_column_name(self.documents, "draw")
        sampled_df = self._drawn(
            self.documents.filter(F.col("text").rlike(_WORD_PATTERN)),
            _hash_position(self.seed),
            draw_col,
            n_shards,
        )
        return (
            sampled_df.repartitionById(n_shards, F.col(draw_col)["shard"])
            .sortWithinPartitions(F.xxhash64(draw_col))
            .drop(draw_col)
        )

    def report(self, n_shards: int | None = None) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``source`` and ``shards`` per input row."""
        n_shards = n_shards or self.default_shards
        distinct_df = (
            self._sizes.filter("size > 0")
            .select("doc_id", "source", "place")
            .distinct()
        )
        join_key = F.struct("doc_id", "source", "place").alias("identity")
        sampled_df = self._drawn(distinct_df, F.col("place"), "draw", n_shards)
        shards_df = sampled_df.groupBy(join_key).agg(
            F.sort_array(F.collect_list("draw.shard")).alias("shards")
        )
        report_df = (
            _with_plan(self._sizes, self._plan, "plan")
            .select("*", join_key)
            .join(shards_df, "identity", "left")
        )
        report_df = report_df.withColumn("shards", F.coalesce("shards", F.array()))
        sampled_words = (F.col("size") * F.size("shards")).alias("taken")
        return report_df.select(
            "doc_id",
            "size",
            "plan.source_size",
            "plan.target",
            sampled_words,
            "source",
            "shards",
        )

    def _drawn(
        self, df: DataFrame, position: Column, draw_col: str, n_shards: int
    ) -> DataFrame:
        """Return one row per sampled copy, with its ``time`` (epoch plus position) and ``shard`` in the struct ``draw_col``."""
        spark = df.sparkSession
        words_per_block = max(
            1.0, self._targets.sum() / min(_MAX_BLOCKS, n_shards * _BLOCKS_PER_SHARD)
        )
        block_counts = np.ceil(self._targets / words_per_block).astype(np.int64)
        seed = self.seed

        def generate_shard_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch["id"].to_pylist():
                    source_ids, blocks = get_shard_blocks(
                        block_counts, n_shards, shard, seed
                    )
                    yield pa.record_batch(
                        {
                            "number": source_ids,
                            "block": blocks,
                            "shard": np.full(len(blocks), shard),
                        }
                    )

        assignments_df = materialize(
            spark.range(n_shards).mapInArrow(
                generate_shard_blocks, "number long, block long, shard long"
            )
        )
        plan_col = unique_column_name(df, "plan")
        time_col = unique_column_name(df, "time")
        sampled_df = _with_plan(df, self._plan, plan_col).withColumn(
            time_col, F.explode(_sample_positions(F.col(plan_col), position))
        )
        blocks = with_join_hint(assignments_df).select(F.struct("*").alias(draw_col))
        block_matches = F.col(draw_col)["block"] == _assign_block(
            F.col(plan_col), F.col(time_col), words_per_block
        )
        sharded_df = sampled_df.join(
            blocks,
            (F.col(draw_col)["number"] == F.col(plan_col)["number"]) & block_matches,
        )
        draw_struct = F.struct(
            F.col(time_col).alias("time"),
            F.col(draw_col)["shard"].cast("int").alias("shard"),
        )
        return sharded_df.withColumn(draw_col, draw_struct).drop(plan_col, time_col)


def _hash_position(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2**53


def _with_plan(df: DataFrame, plan_df: DataFrame, plan_col: str) -> DataFrame:
    extra_bytes = (
        8 * F.size("edge_places") if "edge_places" in plan_df.columns else None
    )
    nested_plan_df = with_join_hint(plan_df, extra_bytes).select(
        F.struct("*").alias(plan_col)
    )
    return df.join(
        nested_plan_df, F.col("source").eqNullSafe(F.col(plan_col)["source"]), "left"
    )


def _sample_positions(plan: Column, position: Column) -> Column:
    """Return an array of epoch plus position, with one element for each epoch that includes the document."""
    in_last_epoch = (
        F.floor(position * plan["slots"]) < plan["edge"]
    ) | F.array_contains(plan["edge_places"], position)
    n_copies = plan["epochs"] + F.coalesce(in_last_epoch.cast("int"), F.lit(0))
    return F.transform(
        F.array_repeat(position, n_copies), lambda pos, epoch: epoch + pos
    )


def _assign_block(
    plan: Column, sample_position: Column, words_per_block: float
) -> Column:
    n_blocks = F.ceil(plan["target"] / words_per_block)
    end_position = plan["epochs"] + F.coalesce(
        F.array_max(plan["edge_places"]), (plan["edge"] + 1) / plan["slots"], F.lit(0)
    )
    return F.least(
        F.floor(F.try_divide(sample_position, end_position) * n_blocks), n_blocks - 1
    )


def _compute_last_epoch_boundaries(
    sizes_df: DataFrame, plan_df: DataFrame
) -> DataFrame:
    """For each source, find the slot (range of positions) where its last epoch ends and the positions sampled from it."""
    slotted_df = _with_plan(sizes_df.filter("size > 0"), plan_df, "plan").filter(
        "plan.rest > 0"
    )
    slot = F.floor(F.col("place") * F.col("plan.slots")).alias("edge")
    slotted_df = slotted_df.select("plan.number", "plan.rest", slot, "place", "size")
    slot_totals_df = materialize(
        slotted_df.groupBy("number", "edge", "rest").agg(F.sum("size").alias("words"))
    )
    cumulative_df = (
        Series.of(slot_totals_df, ["number"], ["edge"])
        .running(so_far=total(F.col("words")))
        .rows
    )
    boundaries_df = cumulative_df.select(
        "number",
        "edge",
        "words",
        (F.col("rest") - F.col("so_far") + F.col("words")).alias("room"),
    )
    boundaries_df = materialize(boundaries_df.filter("room > 0 AND room <= words"))
    boundary_docs_df = slotted_df.join(
        with_join_hint(boundaries_df), ["number", "edge"]
    )
    boundary_docs_df = boundary_docs_df.groupBy("number", "edge", "room", "place").agg(
        F.sum("size").alias("size")
    )
    return boundary_docs_df.groupBy("number").applyInArrow(
        _fill_boundary_slot, "number int, edge long, edge_places array<double>"
    )


def _fill_boundary_slot(slot: pa.Table) -> pa.Table:
    """Fill a slot's remaining word budget using first-fit.

    Tries with and without the first document that overflows the budget, and keeps the closer result.
    """
    slot = slot.sort_by("place")
    sizes = slot["size"].to_pylist()
    budget = slot["room"][0].as_py()

    def first_fit(selected: list[int]) -> tuple[float, list[int]]:
        remaining = budget - sum(sizes[i] for i in selected)
        for i, size in enumerate(sizes):
            if size <= remaining and i not in selected:
                selected.append(i)
                remaining -= size
        return abs(remaining), selected

    _, selected = min(
        first_fit([]), first_fit([int(np.searchsorted(np.cumsum(sizes), budget))])
    )
    positions = pa.array([slot["place"].to_numpy()[selected]], pa.list_(pa.float64()))
    return slot[:1].select(["number", "edge"]).append_column("edge_places", positions)


def get_shard_blocks(
    block_counts: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source index and block index of each block in a shard. Shard sizes differ by at most one block."""
    counts = block_counts
    offsets = np.zeros_like(block_counts)
    n_blocks = int(block_counts.sum())
    low, high = 0, n_shards
    while high - low > 1 and counts.any():
        middle = (low + high) // 2
        n_left = n_blocks * middle // n_shards - n_blocks * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, n_left)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            counts = counts - left_counts
            offsets = offsets + left_counts
            low = middle
    source_ids = np.repeat(np.arange(len(block_counts)), counts)
    ranks = (
        offsets[source_ids]
        + np.arange(len(source_ids))
        - counts_to_offsets(counts)[source_ids]
    )
    return source_ids, _feistel_permute(
        ranks, block_counts[source_ids], mix64(mix64(source_ids) + np.uint64(seed))
    )


def _feistel_permute(
    ranks: np.ndarray, lengths: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each rank through a keyed permutation of ``range(length)``, using a Feistel network with cycle walking."""
    moduli = np.ceil(np.sqrt(lengths)).astype(np.uint64)
    values = ranks.astype(np.uint64)
    pending = np.arange(len(ranks))
    while len(pending):
        modulus = moduli[pending]
        left, right = np.divmod(values[pending], modulus)
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                (
                    left
                    + mix64(keys[pending] + right * _FEISTEL_ROUNDS + round_index)
                    % modulus
                )
                % modulus,
            )
        values[pending] = left * modulus + right
        pending = pending[values[pending] >= lengths[pending]]
    return values.astype(np.int64)
