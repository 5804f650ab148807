"""Deterministic cross-validation folds, train/test splits and class weights.

Within each class, a fold or test set is a contiguous range of ordered rows, so it is defined by its upper
boundary key. ``OrderStatistics`` computes these few boundaries exactly. Rows are then assigned without
a sort or a shuffle, and the result is independent of the input's partitioning and row order.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.errors import SingleClassError, require_columns
from cohortcast.functions.sql import quoted_column_list, literal, named_exprs, quoted
from cohortcast.operators.order_statistics import OrderStatistics, Parts, Rank
from cohortcast.operators.running_totals import add_running_totals
from cohortcast.runtime import collect_bounded, materialize

FOLD_COUNT = 5
TEST_PERCENT = 20
DUPLICATES_PER_BATCH = 10_000


def assign_stratified_folds(
    df: DataFrame, label_col: str, key_col: str, n_folds: int = FOLD_COUNT
) -> DataFrame:
    """Add a 1-based ``fold`` by splitting each class into near-equal ranges of ``key_col``, larger folds first.

    ``label_col`` must hold integer classes and ``key_col`` must be a unique numeric key.
    """
    key_stats = OrderStatistics(df, [key_col], part=label_col)
    boundary_ranks = {
        (label, fold): Rank(
            key_col,
            fold * (size // n_folds) + min(fold, size % n_folds) - 1,
            frozenset([label]),
        )
        for label, size in key_stats.part_sizes(key_col).items()
        for fold in range(1, n_folds)
    }
    boundaries = key_stats.values_at(boundary_ranks.values())
    cases = " ".join(
        f"WHEN {quoted(label_col)} = {label} AND {quoted(key_col)} <= {literal(boundaries[rank])} THEN {fold}"
        for (label, fold), rank in boundary_ranks.items()
    )
    return df.withColumn(
        "fold", F.expr(f"CASE {cases} ELSE {n_folds} END" if cases else str(n_folds))
    )


def training_folds(n_folds: int = FOLD_COUNT) -> dict[int, frozenset[int]]:
    """Map each validation fold to its training folds."""
    folds = frozenset(range(1, n_folds + 1))
    return {fold: folds - {fold} for fold in sorted(folds)}


def allocate_holdout_counts(
    class_sizes: Mapping[int, int], test_percent: int
) -> dict[int, int]:
    """Allocate the rounded-up test size to classes by the largest remainder method. Ties go to the lower label."""
    n_rows = sum(class_sizes.values())
    n_test = -(-n_rows * test_percent // 100)
    shares = {
        label: divmod(n_test * size, n_rows) for label, size in class_sizes.items()
    }
    n_unallocated = n_test - sum(base_count for base_count, _ in shares.values())
    rounded_up_labels = sorted(shares, key=lambda label: (-shares[label][1], label))[
        :n_unallocated
    ]
    return {
        label: base_count + (label in rounded_up_labels)
        for label, (base_count, _) in shares.items()
    }


def holdout_flag(
    df: DataFrame,
    label_col: str,
    key_col: str,
    test_percent: int = TEST_PERCENT,
    seed: int = presets.SEED,
) -> Column:
    """Return a boolean column that flags exactly each class's quota of holdout rows, by lowest key hash.

    ``key_col`` must be a unique integer key. XXH64 is one-to-one on 64-bit integers, so hashes cannot collide.
    """
    hash_sql = f"xxhash64({int(seed)}, CAST({quoted(key_col)} AS BIGINT))"
    hash_stats = OrderStatistics(
        df.select(label_col, *named_exprs(draw=hash_sql)), ["draw"], part=label_col
    )
    quotas = allocate_holdout_counts(hash_stats.part_sizes("draw"), test_percent)
    boundary_ranks = {
        label: Rank("draw", quota - 1, frozenset([label]))
        for label, quota in quotas.items()
        if quota
    }
    boundaries = hash_stats.values_at(boundary_ranks.values())
    predicates = [
        f"({quoted(label_col)} <=> {label} AND {hash_sql} <= {boundaries[rank]}L)"
        for label, rank in boundary_ranks.items()
    ]
    return F.expr(" OR ".join(predicates) or "false")


def stratified_split(
    df: DataFrame,
    label_col: str,
    key_col: str,
    test_percent: int = TEST_PERCENT,
    seed: int = presets.SEED,
) -> DataFrame:
    """Add the ``holdout_flag`` as ``is_test``. Unlike ``randomSplit`` and ``sampleBy``, this gives exact counts."""
    return df.withColumn(
        "is_test", holdout_flag(df, label_col, key_col, test_percent, seed)
    )


def class_sizes(
    df: DataFrame,
    label_col: str,
    part_col: str | None = None,
    training_sets: Sequence[Parts] = (None,),
) -> list[tuple[int, int]]:
    """Return the row counts of class 0 and class 1 for each training set. Raise if either class is missing."""
    require_columns(df, [label_col], "fit a classifier")
    counts_df = df.groupBy(
        *named_exprs(
            part=quoted(part_col) if part_col else "0", label=quoted(label_col)
        )
    ).agg(*named_exprs(n="count(*)"))
    counts = collect_bounded(counts_df, "classes")
    if invalid_labels := {row.label for row in counts} - {0, 1}:
        raise ValueError(
            f"The label {label_col} must be 0 or 1, but also holds {invalid_labels.pop()}"
        )
    sizes_per_set = []
    for parts in training_sets:
        sizes = Counter()
        for row in counts:
            sizes[row.label] += row.n if parts is None or row.part in parts else 0
        if not (sizes[0] and sizes[1]):
            raise SingleClassError(
                f"Cannot fit a model of {label_col}: the training rows must hold both classes,"
                f" but {sizes[0]} are of class 0 and {sizes[1]} of class 1"
            )
        sizes_per_set.append((sizes[0], sizes[1]))
    return sizes_per_set


def balanced_weights(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and a ``class_weight`` per label and class, giving all classes the same total weight."""
    labels_df = df.unpivot([], list(label_cols), "label_name", "class_value")
    counts_df = labels_df.groupBy("label_name", "class_value").agg(
        *named_exprs(n_rows="count(*)")
    )
    return counts_df.selectExpr(
        "*", "avg(n_rows) OVER (PARTITION BY label_name) / n_rows AS class_weight"
    )


def add_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add unique 1-based row numbers to a table without a key, independent of its partitioning and row order.

    Rows are ordered by a hash of their values. Duplicates are aggregated before the shuffle and
    exploded afterwards in small batches, so that a heavily duplicated row does not cause task skew.
    """
    distinct_df = df.groupBy(*df.columns).agg(*named_exprs(_copies="count(*)"))
    hashed_df = distinct_df.withColumn(
        "_hash", F.expr(f"CAST(xxhash64({quoted_column_list(df.columns)}) AS DOUBLE)")
    )
    ranges_df = add_running_totals(
        materialize(hashed_df, "distinct-rows"),
        [],
        "_hash",
        ["_copies"],
        tie_break=df.columns,
    )
    ranges_df = ranges_df.withColumnRenamed("_copies_running", "_last")
    batches_df = ranges_df.selectExpr(
        "*",
        f"explode(sequence(_last - _copies + 1, _last, {DUPLICATES_PER_BATCH})) AS _first",
    )
    row_number_sql = f"explode(sequence(_first, least(_last, _first + {DUPLICATES_PER_BATCH - 1}))) AS {quoted(output_col)}"
    return batches_df.repartition("_first").selectExpr(
        row_number_sql, *map(quoted, df.columns)
    )
