"""Train, validation and test splits with exact sizes."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.functions.labels import DEFAULT_HORIZON_SECONDS, failure_label
from stackwatch.functions.randomness import DEFAULT_SEED, row_seed
from stackwatch.operators.joins import lookup_join
from stackwatch.operators.relational import row_key, run_column
from stackwatch.operators.series import Series
from stackwatch.sources.scratch import materialize

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_FRACTION = 0.8
DEFAULT_NUM_FOLDS = 3


def ordered_split(runs: DataFrame, train_share: float = TRAIN_FRACTION) -> DataFrame:
    """Deduplicate and add ``row_index`` (0-based, by run and time) and ``split``, using the first rows for training."""
    is_train = F.col("row_index") < _floor_fraction(F.col("_rows"), train_share)
    return (
        _with_row_index(runs)
        .withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))
        .drop("_rows")
    )


def fold_role(
    train_count: Column, fold: Column, num_folds: int = DEFAULT_NUM_FOLDS
) -> Column:
    """Return the role (train or validation) of the row at ``row_index`` in a 1-based fold, or null if unused.

    The tail of the training set is divided into equal blocks. Each fold validates on one block and trains on
    all rows before it.
    """
    block_size = _floor_fraction(train_count, Fraction(1, num_folds + 1))
    validation_end = train_count - (num_folds - fold) * block_size
    row_index = F.col("row_index")
    return F.when(row_index < validation_end - block_size, TRAIN).when(
        row_index < validation_end, VALIDATION
    )


def expanding_folds(
    runs: DataFrame,
    num_folds: int = DEFAULT_NUM_FOLDS,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Return each training row of ``ordered_split`` once per fold that uses it, with its ``fold_role``."""
    keys = row_key(runs)
    role = fold_role(
        _floor_fraction(F.col("_rows"), train_share), F.col("fold"), num_folds
    )
    return (
        _with_row_index(runs.select(*keys))
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(num_folds))))
        .select("fold", *keys, "row_index", role.alias("fold_role"))
        .filter(F.col("fold_role").isNotNull())
    )


def stratified_split(
    runs: DataFrame,
    horizon: float = DEFAULT_HORIZON_SECONDS,
    train_share: float = 0.7,
    validation_share_of_rest: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the key, ``label`` and a random ``split`` for each distinct row, with exact proportions per label."""
    keys = row_key(runs)
    labelled = runs.select(
        *keys,
        failure_label(horizon).alias("label"),
        row_seed(seed, keys).alias("_draw"),
    )
    shuffled = Series.of(labelled, ["label"], ["_draw", *keys], drop_copies=True)
    ranked = shuffled.numbered("_place", "_rows").rows
    train_end = _floor_fraction(F.col("_rows"), train_share)
    validation_end = train_end + _floor_fraction(
        F.col("_rows") - train_end, validation_share_of_rest
    )
    row_number = F.col("_place")
    split = (
        F.when(row_number <= train_end, TRAIN)
        .when(row_number <= validation_end, VALIDATION)
        .otherwise(TEST)
    )
    return ranked.select(*keys, "label", split.alias("split"))


def with_stratified_split(
    df: DataFrame,
    horizon: float = DEFAULT_HORIZON_SECONDS,
    train_share: float = 0.7,
    validation_share_of_rest: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the ``split`` from ``stratified_split`` to a wide table without shuffling the table.

    Only the keys are ranked. Each split is a contiguous range of the random order, so its upper bound
    for each of the two labels is enough to assign any row.
    """
    keys = row_key(df)
    sort_key = F.struct(row_seed(seed, keys).alias("_draw"), *keys)
    assignments = stratified_split(
        df, horizon, train_share, validation_share_of_rest, seed
    )
    upper_bounds = assignments.groupBy("label", "split").agg(
        F.max(sort_key).alias("end")
    )
    bound_type = upper_bounds.schema["end"].dataType.simpleString()
    split = F.lit(TEST)
    for label, split_name, upper_bound in sorted(
        upper_bounds.collect(),
        key=lambda row: (TEST, VALIDATION, TRAIN).index(row["split"]),
    ):
        is_within_bound = sort_key <= F.struct(*map(F.lit, upper_bound)).cast(
            bound_type
        )
        split = F.when(
            (failure_label(horizon) == label) & is_within_bound, split_name
        ).otherwise(split)
    return df.withColumn("split", split)


def rank_fault_types(runs: DataFrame, train_share: float = 0.7) -> DataFrame:
    """Return one row per fault type, with its ``type_rank`` by first occurrence and its ``split``."""
    run_col, rank = run_column(runs), F.col("_rank")
    run_starts = runs.groupBy("fault_type", run_col).agg(
        F.min("run_time").alias("run_time")
    )
    first_occurrences = materialize(
        run_starts.groupBy("fault_type").agg(
            F.min(F.struct(run_col, "run_time")).alias("_first")
        )
    )
    ranked_types = (
        Series.of(first_occurrences, [], ["_first"]).numbered("_rank", "_types").rows
    )
    split = F.when(
        rank <= _floor_fraction(F.col("_types"), train_share), TRAIN
    ).otherwise(TEST)
    return materialize(
        ranked_types.select(
            "fault_type", rank.cast("int").alias("type_rank"), split.alias("split")
        )
    )


def fault_type_holdout(df: DataFrame, ranked_types: DataFrame) -> DataFrame:
    """Add the rank and split of each row's fault type, so that no type appears in both train and test."""
    joined = lookup_join(df, ranked_types, ["fault_type"], spread_by=row_key(df))
    return joined.select(*df.columns, "type_rank", "split")


def _with_row_index(runs: DataFrame) -> DataFrame:
    numbered = (
        Series.of(runs, [], row_key(runs), drop_copies=True)
        .numbered("row_index", "_rows")
        .rows
    )
    return numbered.withColumn("row_index", F.col("row_index") - 1)


def _floor_fraction(count: Column, fraction: float | Fraction) -> Column:
    """Compute ``floor(fraction * count)`` with integer arithmetic; in floating point, 0.7 * 90 is just below 63."""
    ratio = Fraction(fraction).limit_denominator(10_000)
    if not 0 <= ratio <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {fraction}")
    return F.call_function(
        "div", count.cast("bigint") * ratio.numerator, F.lit(ratio.denominator)
    )
