"""URL filter tests. All URLs are synthetic."""

import math
import random
from statistics import mean, median, pvariance

import pytest
import xxhash
from pyspark.sql import functions as F

from cohortcast.llm.frames import store
from cohortcast.llm.queries import URL_RULES
from cohortcast.llm.url_filter import UrlRule, filter_urls
from cohortcast.llm.url_model import fit_url_model, url_key
from cohortcast.runtime import create_local_df
from tests.llm import brute_force
from tests.support import get_physical_plan, rows_of, to_pandas

TOPICS = {
    True: ("casino", "bonus", "pills", "cheap", "win", "xxx", "loan", "777"),
    False: (
        "history",
        "science",
        "library",
        "article",
        "recipes",
        "museum",
        "garden",
        "physics",
    ),
}


def make_topic_url(rng: random.Random, is_spam: bool, domain: str) -> str:
    first, second, third = rng.choices(TOPICS[is_spam], k=3)
    return f"https://{first}-{second}.{domain}/{third}/{rng.randrange(1000)}"


def make_pages_df(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://a.net/x": ("a.net", "/x", "net/"),
        "HTTP://WWW.Example.NET/en/1?q=/de/#f": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?to=/en/": ("example.net", "", None),
        "http://internet/": ("internet", "/", None),
        "http://example.com:80/de/": ("example.com:80", "/de/", None),
        "x://example.com/de/a://org/fr/": (
            "example.com",
            "/de/a://org/fr/",
            "example.com/de/",
        ),
        "://org/fr/\n😀": ("org", "/fr/\n😀", "org/fr/"),
        "ftp://É.ORG/fr": ("É.org", "/fr", None),
        "example.net/en/": ("", "", None),
        None: ("", "", None),
    }
    rows = (
        filter_urls(make_pages_df(spark, cases), URL_RULES).orderBy("page_id").collect()
    )
    assert [(row.host, row.path, row.rule) for row in rows] == list(cases.values())
    verdicts = {rule.name: {rule.verdict} for rule in URL_RULES}
    assert all(
        row.verdict in verdicts.get(row.rule, {"allow", "block"}) for row in rows
    )


def test_scores_match_reference_smoothing(spark, without_broadcasts, monkeypatch):
    monkeypatch.setattr("cohortcast.llm.url_model.SMALL_TABLE_ROWS", 60)
    rng = random.Random(1)
    examples = {
        make_topic_url(rng, is_spam, "test"): is_spam for is_spam in [True, False] * 15
    }
    training = {True: [], False: []}
    for url, is_spam in examples.items():
        if brute_force.signed(xxhash.xxh64_intdigest(url.encode(), 42)) % 5:
            training[is_spam].append(url)
    model = fit_url_model(
        create_local_df(
            spark, [*examples.items()] * 2, "url string, is_rejected boolean"
        ),
        3,
        4,
    )

    pages_df = make_pages_df(
        spark, ["", "😀é\n", "https://casino-library.test/win/1", next(iter(examples))]
    )
    for row in (
        pages_df.select("url", url_key(F.col("url")))
        .join(model.score(pages_df), "url_key", "left")
        .collect()
    ):
        assert row.score == pytest.approx(
            brute_force.url_score(row.url, training, 3, 4), abs=1e-8
        )


def test_scoring_plans_avoid_collect_list_and_decimal_casts(spark, monkeypatch):
    plans = []

    def store_spy(df, label):
        plans.append(get_physical_plan(df))
        return store(df, label)

    monkeypatch.setattr("cohortcast.llm.url_model.store", store_spy)
    rng = random.Random(4)
    examples = [
        (make_topic_url(rng, is_spam, "test"), is_spam)
        for is_spam in [True, False] * 10
    ]
    model = fit_url_model(
        create_local_df(spark, examples, "url string, is_rejected boolean"), 1
    )
    assert "decimal" not in get_physical_plan(
        model.score(make_pages_df(spark, ["https://casino.test/"]))
    )
    assert not any("collect_list" in plan for plan in plans)


@pytest.mark.parametrize("max_order", [0, 5])
def test_scores_match_reference_for_null_empty_duplicate_and_unseen_urls(
    spark, max_order
):
    rng = random.Random(5)
    examples = {
        make_topic_url(rng, is_spam, "test"): is_spam for is_spam in [True, False] * 15
    }
    training = {True: [], False: []}
    for url, is_spam in examples.items():
        if brute_force.signed(xxhash.xxh64_intdigest(url.encode(), 42)) % 5:
            training[is_spam].append(url)
    labelled = create_local_df(
        spark, examples.items(), "url string, is_rejected boolean"
    )

    urls = [None, "", "", "\x02\x03", "😀é\n", "z" * 300, *[next(iter(examples))] * 2]
    rows = sorted(
        filter_urls(
            make_pages_df(spark, urls), [], max_order, labelled=labelled
        ).collect()
    )
    expected = [
        brute_force.url_score(url or "", training, max_order, 5) for url in urls
    ]
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-8)


def test_classifies_unseen_hosts_by_url_text(spark):
    rng = random.Random(2)
    matched_urls = [
        make_topic_url(rng, spam, "spam.test" if spam else "good.test")
        for spam in [True, False, False] * 150
    ]
    labels = [True, False] * 100
    urls = [
        *(make_topic_url(rng, is_spam, "other.test") for is_spam in labels),
        *matched_urls,
    ]
    result_df = filter_urls(
        make_pages_df(spark, urls),
        [UrlRule("block", "spam.test"), UrlRule("allow", "good.test")],
    )
    unmatched_pdf = to_pandas(result_df.where("rule IS NULL").orderBy("page_id"))
    assert ((unmatched_pdf.verdict == "block") == labels).mean() >= 0.95
    assert ((unmatched_pdf.reject_probability - labels) ** 2).mean() < 0.05


def test_falls_back_to_rules_without_examples_of_both_classes(spark):
    result_df = filter_urls(
        make_pages_df(spark, ["http://a.net/1", "http://a.net/2", "http://a.com/1"]),
        URL_RULES,
    )
    expected = [(0, "block", None), (1, "block", None), (2, "allow", None)]
    assert rows_of(result_df.select("page_id", "verdict", "score")) == expected


def test_probabilities_and_verdicts_from_labelled_urls_match_reference(spark):
    rng = random.Random(3)
    # Flip about 20% of the labels so that the probabilities do not saturate at 0 or 1.
    examples = {
        make_topic_url(rng, is_spam, "test"): is_spam != (rng.random() < 0.2)
        for is_spam in [True, False] * 40
    }
    training, held_out = ({True: [], False: []} for _ in range(2))
    for url, is_spam in examples.items():
        (
            training
            if brute_force.signed(xxhash.xxh64_intdigest(url.encode(), 42)) % 5
            else held_out
        )[is_spam].append(url)
    rejected_scores, accepted_scores = (
        [brute_force.url_score(url, training, 2, 5) for url in class_urls]
        for class_urls in held_out.values()
    )
    slope = (mean(rejected_scores) - mean(accepted_scores)) / mean(
        [pvariance(rejected_scores), pvariance(accepted_scores)]
    )
    urls = [make_topic_url(rng, is_spam, "test") for is_spam in [True, False] * 6]
    distances = [
        brute_force.url_score(url, training, 2, 5)
        - mean(map(mean, (rejected_scores, accepted_scores)))
        for url in urls
    ]
    expected = [1 / (1 + math.exp(-slope * distance)) for distance in distances]

    labelled = [(url.upper(), is_spam) for url, is_spam in examples.items()] + [
        (None, True),
        ("x", None),
    ]
    labelled = create_local_df(spark, labelled, "url string, is_rejected boolean")
    threshold = median(expected)
    rows = sorted(
        filter_urls(
            make_pages_df(spark, urls),
            [],
            max_order=2,
            block_above=threshold,
            labelled=labelled,
        ).collect()
    )
    assert [row.reject_probability for row in rows] == pytest.approx(expected, abs=1e-6)
    assert [row.verdict for row in rows] == [
        "block" if probability > threshold else "allow" for probability in expected
    ]

    boundary_threshold = rows[0].reject_probability
    boundary_rows = sorted(
        filter_urls(
            make_pages_df(spark, urls),
            [],
            block_above=boundary_threshold,
            model=fit_url_model(labelled, 2),
        ).collect()
    )
    assert [row.verdict == "block" for row in boundary_rows] == [
        row.reject_probability > boundary_threshold for row in rows
    ]
