"""Classify URLs as accepted or rejected by comparing their likelihood under two character-level language models.

Each class has a Markov model with Witten-Bell smoothing. Rare contexts are pruned, so the effective order varies from
character to character. A URL's score is its mean log-likelihood ratio per character, calibrated to a probability on
held-out URLs.

The URL, window and n-gram tables all grow with the corpus, so they are joined with sort-merge joins.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import named_exprs
from cohortcast.llm.frames import lower_ascii, store
from cohortcast.operators.joins import sort_merge_join
from cohortcast.runtime import SMALL_TABLE_ROWS, get_shuffle_partitions

CLASSES = ("accepted", "rejected")
START, END = "\x02", "\x03"
UNSEEN_CHAR_PROBABILITY = 1 / 256
HOLDOUT_BUCKETS = 5
MIN_VARIANCE = 1e-6
# Log-ratios are summed as fixed-point integers in units of 1e-9. Integer sums are order-independent, so results are
# bit-for-bit reproducible.
FIXED_POINT_SCALE = 10**9


def url_key(url: Column) -> Column:
    """Hash a URL of any length to a fixed-size join key."""
    return F.unhex(F.md5(url)).alias("url_key")


@dataclass(frozen=True)
class UrlModel:
    """Materialised per-class n-gram and context counts, plus the linear calibration from scores to log-odds."""

    ngrams: DataFrame
    contexts: DataFrame
    max_order: int
    midpoint: float = 0.0
    slope: float = 1.0

    def score(self, urls: DataFrame) -> DataFrame:
        """Return ``url_key``, ``score`` and ``reject_probability`` for each distinct ``url``."""
        distinct_urls = (
            urls.select("url")
            .distinct()
            .repartition(get_shuffle_partitions(urls.sparkSession))
        )
        keyed_urls = store(distinct_urls.select("url", url_key(F.col("url"))), "urls")
        positions = keyed_urls.select("url_key", _explode_char_windows(self.max_order))
        windows = store(
            positions.groupBy("window").agg(F.count("*").alias("n_uses")), "url-windows"
        )
        with_ratios = _join_ratios(
            positions, store(self._log_ratios(windows), "window-ratios")
        )
        mean_log_ratio = F.sum("log_ratio") / FIXED_POINT_SCALE / F.count("*")
        scores = with_ratios.groupBy("url_key").agg(mean_log_ratio.alias("score"))
        return scores.withColumn(
            "reject_probability",
            1 / (1 + F.exp(self.slope * (self.midpoint - F.col("score")))),
        )

    def _log_ratios(self, windows: DataFrame) -> DataFrame:
        """Add the fixed-point ``log_ratio``: the log-probability of each window's last character under the rejected
        model minus that under the accepted model.

        An n-gram's probability is interpolated with that of its suffix. Orders are processed from lowest to highest, so
        each distinct n-gram is smoothed once, regardless of how many windows end with it.
        """
        suffixes = windows.select("n_uses", _explode_suffix_ngrams(self.max_order))
        query_ngrams = (
            suffixes.groupBy("ngram")
            .agg(F.sum("n_uses").alias("n_uses"))
            .withColumn("context", _ngram_context())
        )
        # At most one distinct n-gram per character shares a given context or suffix, so these joins have no hot keys.
        ngram_stats = sort_merge_join(
            sort_merge_join(query_ngrams, self.contexts, "context", "left"),
            self.ngrams,
            "ngram",
            "left",
        )
        ngram_stats = store(
            ngram_stats.fillna(0)
            .withColumn("order", F.length("context"))
            .drop("context"),
            "ngram-evidence",
        )

        def smoothed_probability(label: str) -> Column:
            lower, total, types = (
                F.col(f"{label}_{stat}") for stat in ("lower", "total", "types")
            )
            return (
                F.when(total > 0, (F.col(label) + types * lower) / (total + types))
                .otherwise(lower)
                .alias(label)
            )

        lower_order_cols = [f"{label}_lower" for label in CLASSES]
        current = ngram_stats.filter("order = 0").withColumns(
            dict.fromkeys(lower_order_cols, F.lit(UNSEEN_CHAR_PROBABILITY))
        )
        for order in range(1, self.max_order + 1):
            lower_order = current.select(
                "ngram", *map(smoothed_probability, CLASSES)
            ).toDF("suffix", *lower_order_cols)
            higher_order = ngram_stats.filter(F.col("order") == order).withColumn(
                "suffix", F.right("ngram", F.lit(order))
            )
            current = sort_merge_join(higher_order, lower_order, "suffix")
        log_ratio = (
            F.ln(
                smoothed_probability("rejected") / smoothed_probability("accepted")
            ).cast("decimal(12, 9)")
            * FIXED_POINT_SCALE
        )
        return current.select(
            F.col("ngram").alias("window"),
            "n_uses",
            log_ratio.cast("long").alias("log_ratio"),
        )


def fit_url_model(
    examples: DataFrame, max_order: int = 5, min_context_count: int = 5
) -> UrlModel | None:
    """Fit a model on distinct (``url``, ``is_rejected``) rows, or return None if either class has no training URL.

    ASCII letters are lower-cased, and rows with nulls are dropped. One fifth of the URLs are held out by hash for
    calibration, which models their scores as two Gaussians with equal variance and equal priors. If the holdout set is
    missing a class or ranks the classes incorrectly, the raw score is used as the log-odds.
    """
    examples = (
        examples.select(lower_ascii(F.col("url")).alias("url"), "is_rejected")
        .dropna()
        .distinct()
    )
    examples = store(
        examples.withColumn(
            "held_out", F.pmod(F.xxhash64("url"), HOLDOUT_BUCKETS) == 0
        ),
        "url-examples",
    )
    training = examples.filter("NOT held_out")
    calibration = examples.filter("held_out")
    if training.select("is_rejected").distinct().count() < len(CLASSES):
        return None

    by_window = training.select(
        "is_rejected", _explode_char_windows(max_order)
    ).groupBy("window")
    window_counts = by_window.agg(
        *named_exprs(
            accepted="count_if(NOT is_rejected)", rejected="count_if(is_rejected)"
        )
    )
    by_ngram = window_counts.select(
        *CLASSES, _explode_suffix_ngrams(max_order)
    ).groupBy("ngram")
    ngrams = store(
        by_ngram.agg(*(F.sum(label).alias(label) for label in CLASSES)), "url-ngrams"
    )
    contexts = ngrams.groupBy(_ngram_context().alias("context")).agg(
        *(F.sum(label).alias(f"{label}_total") for label in CLASSES),
        *(F.count_if(F.col(label) > 0).alias(f"{label}_types") for label in CLASSES),
    )
    frequent_contexts = contexts.filter(
        f"context = '' OR accepted_total + rejected_total >= {min_context_count}"
    )
    return _calibrate_model(
        UrlModel(ngrams, store(frequent_contexts, "url-contexts"), max_order),
        calibration,
    )


def _calibrate_model(model: UrlModel, examples: DataFrame) -> UrlModel:
    scored = sort_merge_join(
        examples.select(url_key(F.col("url")), "is_rejected"),
        model.score(examples),
        "url_key",
    )
    score_stats = scored.groupBy("is_rejected").agg(
        F.round(F.avg("score"), 9).alias("mean"),
        F.round(F.var_pop("score"), 9).alias("variance"),
    )
    by_class = {row.is_rejected: row for row in score_stats.collect()}
    if len(by_class) < len(CLASSES) or by_class[True].mean <= by_class[False].mean:
        return model
    accepted = by_class[False]
    rejected = by_class[True]
    variance = max((accepted.variance + rejected.variance) / 2, MIN_VARIANCE)
    slope = (rejected.mean - accepted.mean) / variance
    return replace(model, midpoint=(accepted.mean + rejected.mean) / 2, slope=slope)


def _join_ratios(positions: DataFrame, ratios: DataFrame) -> DataFrame:
    """Join each position to its window's log-ratio. Frequent windows are broadcast, so only rare ones are shuffled.

    A window is frequent if it accounts for more than 1 / ``SMALL_TABLE_ROWS`` of all positions, so the broadcast table
    has fewer than ``SMALL_TABLE_ROWS`` rows.
    """
    is_frequent = (
        F.col("n_uses")
        > (ratios.agg(F.sum("n_uses")).first()[0] or 0) / SMALL_TABLE_ROWS
    )
    frequent_ratios = F.broadcast(ratios.filter(is_frequent))
    rare_joined = sort_merge_join(
        positions.join(frequent_ratios, "window", "left_anti"),
        ratios.filter(~is_frequent),
        "window",
    )
    return positions.join(frequent_ratios, "window").unionByName(rare_joined)


def _explode_char_windows(max_order: int) -> Column:
    """Explode ``url`` into one row per character plus one for the end marker, each with its preceding context."""
    padded = F.concat(F.lit(START * max_order), "url", F.lit(END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    ).alias("window")


def _explode_suffix_ngrams(max_order: int) -> Column:
    return F.explode(
        F.array(
            *(F.right("window", F.lit(order + 1)) for order in range(max_order + 1))
        )
    ).alias("ngram")


def _ngram_context() -> Column:
    return F.left("ngram", F.length("ngram") - 1)
