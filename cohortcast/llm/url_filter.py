"""Allow or block pages by URL, using a matching rule if there is one and a character-level model otherwise."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import named_exprs
from cohortcast.llm.frames import (
    lower_ascii,
    restore_columns,
    stash_columns,
    stored,
    text_or_empty,
)
from cohortcast.llm.url_model import UrlModel, fit_url_model, url_key
from cohortcast.operators.joins import salted_join

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Matches URLs on a lower-case ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_order: int = 5,
    block_above: float = 0.5,
    labelled: DataFrame | None = None,
    model: UrlModel | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``reject_probability`` to a DataFrame with ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. URLs that match no rule are blocked if
    their reject probability exceeds ``block_above``. Scoring uses ``model`` if provided. Otherwise a model is fitted on
    ``labelled`` (columns ``url`` and ``is_rejected``) or, failing that, on the URLs that match a rule, in which case it
    only learns the features the rules use. Without examples of both classes no model is fitted: score and probability
    are null, and unmatched URLs are allowed.

    A null URL is treated as empty. If a URL has no ``://``, host and path are empty and the model scores the string as
    is. Duplicate URLs count once in training and get identical results. Empty input returns no rows, and existing
    columns with an output column's name are overwritten.
    """
    url = text_or_empty("url")
    parsed = stash_columns(
        pages,
        lower_ascii(url).alias("url"),
        lower_ascii(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    ruled = parsed.withColumn("fit", _longest_matching_rule(rules))
    scores = _url_scores(ruled, labelled, model, max_order)
    scored = salted_join(ruled.select("*", url_key(F.col("url"))), scores, ["url_key"])
    predicted = F.when(F.col("reject_probability") > block_above, "block").otherwise(
        "allow"
    )
    classified = scored.withColumns(
        {"rule": F.col("fit.name"), "verdict": F.coalesce("fit.verdict", predicted)}
    )
    return restore_columns(
        classified,
        pages,
        ["host", "path", "rule", "verdict", "score", "reject_probability"],
    )


@stored
def _url_scores(
    ruled: DataFrame, labelled: DataFrame | None, model: UrlModel | None, max_order: int
) -> DataFrame:
    """Score each distinct URL, or return an empty DataFrame if no model is available."""
    if labelled is None:
        labelled = ruled.filter("fit IS NOT NULL").selectExpr(
            "url", "fit.verdict = 'block' AS is_rejected"
        )
    if model := model or fit_url_model(labelled, max_order):
        return model.score(ruled)
    return ruled.limit(0).select(
        url_key(F.col("url")), *named_exprs(score="0D", reject_probability="0D")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
