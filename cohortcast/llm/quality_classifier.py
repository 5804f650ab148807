"""Score document quality with a rule ensemble trained on a labeled subset of the documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.frames import (
    join_lookup,
    restore_columns,
    stash_columns,
    store,
    text_or_empty,
    work_folder,
)
from cohortcast.llm.rule_ensemble import (
    EnsembleSettings,
    RuleEnsemble,
    fit_rule_ensemble,
)
from cohortcast.llm.text_statistics import STATISTICS, text_statistics
from cohortcast.operators.joins import sort_merge_join

MAX_EXAMPLES = 50_000
SAMPLE_KEY_RANGE = 1 << 62


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    settings: EnsembleSettings = EnsembleSettings(),
) -> RuleEnsemble:
    """Fit a rule ensemble on ``text_statistics``, given ``labels`` with ``doc_id`` and ``label_col`` (1 means good).

    At most ``max_examples`` labeled documents are used, sampled by a seeded hash of their ids. All features are
    derived from the text. Labels other than 0 and 1 are ignored, as are null ids, ids with conflicting labels and
    ids with no matching document. Examples are deduplicated by id; if an id has several texts, one is chosen by hash.
    """
    with work_folder(documents.sparkSession):
        sampled_labels = _sample_labels(
            documents,
            labels.select("doc_id", F.col(label_col).alias("label")),
            max_examples,
            settings,
        )
        labeled_texts = join_lookup(
            documents.select("doc_id", text_or_empty().alias("text")),
            sampled_labels,
            ["doc_id"],
            "inner",
        )
        with_features = labeled_texts.select(
            "doc_id", "label", text_statistics(F.col("text")).alias("figures")
        )
        examples = with_features.groupBy("doc_id", "label").agg(
            F.min_by("figures", F.xxhash64("figures")).alias("figures")
        )
        return fit_rule_ensemble(
            examples.select("label", "figures.*"), STATISTICS, "label", settings
        )


def _sample_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    settings: EnsembleSettings,
) -> DataFrame:
    """Return the valid labels with the lowest sampling hashes. Only about ``2 * max_examples`` rows are sorted."""
    mean_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = sort_merge_join(
        mean_labels.filter("label IN (0, 1)"),
        documents.select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )
    valid_labels = store(
        valid_labels.withColumn(
            "draw", F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), SAMPLE_KEY_RANGE)
        ),
        "labels",
    )
    hash_threshold = min(
        SAMPLE_KEY_RANGE * 2 * max_examples // max(valid_labels.count(), 1),
        SAMPLE_KEY_RANGE,
    )
    sampled_labels = (
        valid_labels.filter(F.col("draw") <= hash_threshold)
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    return store(sampled_labels.drop("draw"), "drawn-labels")


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that a text is good, and ``objection``, the rule that lowers the score most.

    Requires no shuffle. Texts are never truncated, and a null text is scored as an empty one, whose statistics are
    all 0. Rows are scored independently, so ids, duplicate rows and other columns have no effect. Existing columns
    with the same name as an output column are overwritten. Empty input returns no rows.
    """
    with_features = stash_columns(
        documents, F.inline(F.array(text_statistics(text_or_empty())))
    )
    scored = with_features.withColumns(
        {"score": model.probability(), "objection": model.strongest_objection()}
    )
    return restore_columns(scored, documents, ["score", "objection"])
