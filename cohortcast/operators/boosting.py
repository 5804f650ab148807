"""Gradient-boosted tree benchmark, trained on the same features as the logistic regression models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched, groupby

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.operators.binning import fit_binning
from cohortcast.operators.block_boosting import BinnedTrees, fit_block_boosted_trees
from cohortcast.operators.encoding import Encoding, InputSpec, Term, fit_encoding
from cohortcast.operators.sampling import class_sizes
from cohortcast.operators.scoring import with_prediction
from cohortcast.runtime import checkpoint, run_concurrently

# Each level of each tree is a Spark job (600 by default), which multiplies the cost of tiny tasks and long lineage.
MIN_ROWS_PER_TASK = 16_000
# At this task count, tasks grow to ROWS_PER_TASK before more are added.
MAX_SMALL_TASKS = 64
ROWS_PER_TASK = 250_000
DUPLICATES_PER_BATCH = 4096
INDICATORS_PER_KEY = 63
TREES_PER_CHECKPOINT = 10
# MLlib has less startup overhead per pass than Python tasks, but a much higher cost per row.
MAX_MLLIB_ROWS = 250_000
# Block boosting keeps the histograms of a whole level in memory, and their size doubles with each level.
MAX_BLOCK_DEPTH = 10


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. The defaults match the study's benchmark."""

    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    max_bins: int = 256
    # Prevents leaves from overfitting a few rows, since MLlib does not regularise leaf values.
    min_rows_per_leaf: int = 10
    seed: int = presets.SEED


DEFAULT_BOOSTING_SETTINGS = BoostingSettings()


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble and the feature encoding it was trained with."""

    encoding: Encoding
    trees: GBTClassificationModel | BinnedTrees

    def score_rows(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of class 1) and ``predicted`` (the 0/1 prediction)."""
        if isinstance(self.trees, BinnedTrees):
            score = self.trees.probability(F.expr(self.encoding.array_sql()))
            return with_prediction(df.select("*", score.alias("score")))
        scored_df = self.trees.transform(_with_feature_vector(df, self.encoding))
        return with_prediction(
            scored_df.select(
                *df.columns, vector_to_array("_probability")[1].alias("score")
            )
        )


def fit_boosted_trees(
    training: DataFrame,
    spec: InputSpec,
    label: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> BoostedTrees:
    """Fit gradient-boosted trees on all training rows, with log loss and no class weights.

    MLlib's candidate splits depend on partitioning and row order. Both are derived here from the data alone, so the
    same rows produce the same trees on any cluster. Large tables use block boosting with the same candidates and
    split rules; its trees can differ from MLlib's only where two splits tie within floating-point error.
    """
    (class_counts,), scaled_encoding = run_concurrently(
        training.sparkSession,
        lambda: class_sizes(training, label),
        lambda: fit_encoding(training, spec),
    )
    # Disable scaling: trees do not need it, and its partition-dependent rounding could move a row across a split.
    encoding = replace(
        scaled_encoding,
        stats=tuple(
            stats._replace(mean=None, sd=None) for stats in scaled_encoding.stats
        ),
    )
    n_rows = sum(class_counts)
    n_partitions = max(
        1, min(n_rows // MIN_ROWS_PER_TASK, MAX_SMALL_TASKS), n_rows // ROWS_PER_TASK
    )
    keys, terms = _pack_terms(encoding.terms)
    partitioned_df = _repartition_deterministically(
        training.select(*keys, label), terms, label, n_partitions
    )
    if n_rows <= MAX_MLLIB_ROWS or settings.max_depth > MAX_BLOCK_DEPTH:
        return BoostedTrees(
            encoding,
            _fit_with_mllib(
                partitioned_df.select(terms.alias("_terms"), label), label, settings
            ),
        )
    binning = fit_binning(
        partitioned_df,
        terms,
        len(encoding.terms),
        n_rows,
        settings.max_bins,
        settings.seed,
    )
    encoded_df = training.select(F.expr(encoding.array_sql()).alias("_terms"), label)
    trees = fit_block_boosted_trees(
        encoded_df,
        n_rows,
        binning,
        settings.n_trees,
        settings.max_depth,
        settings.learning_rate,
        settings.min_rows_per_leaf,
    )
    return BoostedTrees(encoding, trees)


def _fit_with_mllib(
    partitioned_df: DataFrame, label: str, settings: BoostingSettings
) -> GBTClassificationModel:
    classifier = GBTClassifier(
        featuresCol="_vector",
        labelCol=label,
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_rows_per_leaf,
        seed=settings.seed,
        checkpointInterval=TREES_PER_CHECKPOINT,
    )
    model = classifier.fit(
        checkpoint(
            partitioned_df.select(array_to_vector("_terms").alias("_vector"), label)
        )
    )
    return (
        model.setProbabilityCol("_probability")
        .setRawPredictionCol("")
        .setPredictionCol("")
    )


def _pack_terms(terms: Sequence[Term]) -> tuple[list[Column], Column]:
    """Return compact key columns that group and sort like the term array, and an expression that rebuilds the array.

    Most terms are indicators. Consecutive indicators are bit-packed into one integer, most significant bit first.
    """
    keys, unpack_exprs = [], []
    for is_indicator, term_group in groupby(terms, lambda term: term.code is not None):
        for key_terms in batched(term_group, INDICATORS_PER_KEY if is_indicator else 1):
            key_name = f"_key_{len(keys)}"
            if is_indicator:
                masks = [1 << shift for shift in reversed(range(len(key_terms)))]
                key_sql = " | ".join(
                    f"IF({term.sql} = 1, {mask}L, 0L)"
                    for term, mask in zip(key_terms, masks, strict=True)
                )
                unpack_exprs += [
                    f"IF(({key_name} & {mask}L) = 0, 0D, 1D)" for mask in masks
                ]
            else:
                key_sql = key_terms[0].sql
                unpack_exprs.append(key_name)
            keys.append(F.expr(key_sql).alias(key_name))
    return keys, F.expr(f"CAST(array({', '.join(unpack_exprs)}) AS ARRAY<DOUBLE>)")


def _repartition_deterministically(
    df: DataFrame, terms: Column, label: str, n_partitions: int
) -> DataFrame:
    """Partition and sort rows by their values alone. Duplicates are counted and salted in batches to limit skew."""
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    salted_df = counts_df.withColumn(
        "_first", F.expr(f"explode(sequence(1, _copies, {DUPLICATES_PER_BATCH}))")
    )
    sorted_df = salted_df.repartition(
        n_partitions, terms, label, "_first"
    ).sortWithinPartitions(*df.columns, "_first")
    replicate_sql = f"explode(sequence(_first, least(_copies, _first + {DUPLICATES_PER_BATCH - 1})))"
    return sorted_df.withColumn("_copy", F.expr(replicate_sql)).select(*df.columns)


def _with_feature_vector(df: DataFrame, encoding: Encoding) -> DataFrame:
    return df.withColumn("_vector", array_to_vector(F.expr(encoding.array_sql())))
