import random
import re
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest

from cohortcast.llm import frames
from cohortcast.llm.mixing import apportion, cyclic_weights, mix_documents, plan_mixture
from cohortcast.runtime import materialize, session_settings, create_local_df
from tests.llm import brute_force
from tests.support import get_physical_plan, rows_of, to_pandas

SCHEMA = "doc_id long, text string, source string"


def make_corpus_df(spark, doc_counts: dict[str | None, int]):
    """Build a corpus with the given number of documents per source, each with ten globally unique words."""
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    texts = (
        " \n".join(f"{doc_id}.{word_index}" for word_index in range(10))
        for doc_id in range(len(sources))
    )
    return create_local_df(
        spark, zip(range(len(sources)), texts, sources, strict=True), SCHEMA
    )


def weights(spark, weight_by_source: dict):
    return create_local_df(
        spark, weight_by_source.items(), "source string, weight double"
    )


def test_quotas_match_sequential_sainte_lague(spark):
    rng = random.Random(1)
    cases = [
        ([53, 24, 23], 7),
        ([1, 1, 1], 2),
        ([5, 0], 3),
        ([4, 9], 0),
        ([1000, *[6] * 40], 60),
    ]
    cases += [
        (
            [rng.randint(1, 4) ** 4 for _ in range(rng.randint(1, 25))],
            rng.randrange(200),
        )
        for _ in range(40)
    ]
    rows = [
        (i, party, party_votes, seats)
        for i, (votes, seats) in enumerate(cases)
        for party, party_votes in enumerate(votes)
    ]
    quotas_df = apportion(
        create_local_df(spark, rows, "house int, party int, votes long, seats long"),
        ["house"],
        "party",
    )
    expected = [
        quota
        for votes, seats in cases
        for quota in brute_force.sainte_lague(votes, seats)
    ]
    assert [
        quota for _, _, quota in rows_of(quotas_df.select("house", "party", "quota"))
    ] == expected
    assert expected[:3] == [3, 2, 2]


def test_weights_caps_and_apportions_many_sources_without_single_partition_stage(
    spark, monkeypatch
):
    physical_plans = []

    def record_plan_and_materialize(df, label):
        physical_plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(frames, "materialize", record_plan_and_materialize)
    rng = random.Random(2)
    weight_cycle = [Fraction(1, 10), Fraction(7, 10), 0, 30]
    sizes = [int(1.5 ** rng.uniform(-2, 12)) for _ in range(2000)]
    documents_df = create_local_df(
        spark,
        [(i, "w " * size, f"site{i:04d}") for i, size in enumerate(sizes)],
        SCHEMA,
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan_df = plan_mixture(
            documents_df, cyclic_weights(documents_df, weight_cycle), block_words=64
        )
        plan_pdf = to_pandas(
            plan_df.selectExpr("*", "md5('+' || source) AS tie_break")
        ).sort_values("doc_id")
    assert not [
        plan
        for plan in [*physical_plans, get_physical_plan(plan_df)]
        if "SinglePartition" in plan
    ]

    targets = [0] * len(sizes)
    uncapped_weights = {i: weight_cycle[i % 4] for i in range(len(sizes))}
    while True:
        scale = (sum(sizes) - sum(targets)) / sum(uncapped_weights.values())
        if not (
            over_cap_ids := [
                i
                for i, weight in uncapped_weights.items()
                if weight * scale > 3 * sizes[i]
            ]
        ):
            break
        for i in over_cap_ids:
            targets[i] = 3 * sizes[i]
            del uncapped_weights[i]
    expected_targets = [
        float(uncapped_weights[i] * scale if i in uncapped_weights else target)
        for i, target in enumerate(targets)
    ]
    assert plan_pdf.target.tolist() == pytest.approx(expected_targets, rel=1e-12)
    assert ((plan_pdf.taken - plan_pdf.target).abs() <= 0.5).all()
    sorted_pdf = plan_pdf.sort_values("tie_break")
    expected_quotas = brute_force.sainte_lague(
        list(map(Fraction, sorted_pdf.target)), round(sum(sizes) / 64)
    )
    assert sorted_pdf.quota.tolist() == expected_quotas


@pytest.mark.parametrize(
    ("by_source", "targets"),
    [({"a": 1, "b": 0.3}, [60, 30]), ({"a": -1, "b": None}, [0, 0])],
)
def test_oversized_mixture_samples_positively_weighted_sources_up_to_caps(
    spark, by_source, targets
):
    plan_df = plan_mixture(
        make_corpus_df(spark, {"a": 2, "b": 1}), weights(spark, by_source), share=5.0
    )
    totals_pdf = (
        to_pandas(plan_df).groupby("source").agg({"target": "first", "taken": "sum"})
    )
    assert totals_pdf.target.tolist() == totals_pdf.taken.tolist() == targets


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    weights_df = cyclic_weights(
        make_corpus_df(
            spark, dict.fromkeys([None, "😀", "\uffee", "a2", "a10", "B", ""], 2)
        )
    )
    assert dict(weights_df.collect()) == {
        "": 1,
        "B": 2,
        "a10": 3,
        "a2": 1,
        "\uffee": 2,
        "😀": 3,
        None: 1,
    }


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    documents_df = make_corpus_df(
        spark, {"hot": 80, "tiny": 1, "small": 10, None: 8, "unlisted": 1}
    )
    plan_df = plan_mixture(
        documents_df,
        weights(spark, {"hot": 1, "tiny": 5, "small": 2, None: 2}),
        shard_documents=16,
    )
    plan_pdf = to_pandas(plan_df).fillna({"source": "null"})
    sources_pdf = plan_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "shard": "nunique"}
    )
    assert sources_pdf.target.to_dict() == {
        "hot": 430,
        "tiny": 30,
        "small": 300,
        "null": 240,
        "unlisted": 0,
    }
    assert (sources_pdf.taken == sources_pdf.target).all()
    assert (plan_pdf.taken <= 3 * plan_pdf["size"]).all()
    assert sources_pdf.shard["hot"] == 5


def test_mixture_matches_plan_and_exhausts_source_before_repeating_words(spark):
    documents_df = make_corpus_df(spark, {"a": 60, "b": 20})
    weights_df = weights(spark, {"a": 1, "b": 1.3})
    plan_df = plan_mixture(documents_df, weights_df, block_words=7, seed=5)
    assert rows_of(plan_df.select("source", "quota").distinct()) == [
        ("a", 50),
        ("b", 64),
    ]

    mixed_rows = mix_documents(
        documents_df, weights_df, block_words=7, seed=5
    ).collect()
    original_texts = {row.doc_id: row.text for row in documents_df.collect()}
    assert all(row.text in original_texts[row.doc_id] for row in mixed_rows)
    assert (
        len(
            {row.doc_id for row in mixed_rows if row.text != original_texts[row.doc_id]}
        )
        <= 4
    )
    words_per_doc = Counter(row.doc_id for row in mixed_rows for _ in row.text.split())
    assert words_per_doc == Counter(dict(plan_df.select("doc_id", "taken").collect()))
    word_frequencies = Counter(
        (row.source, word) for row in mixed_rows for word in row.text.split()
    )
    assert Counter((source, n) for (source, _), n in word_frequencies.items()) == {
        ("a", 1): 348,
        ("b", 2): 148,
        ("b", 3): 52,
    }


@pytest.mark.parametrize("share", [0.5, 0.9, 1.5])
def test_partially_sampled_document_yields_words_from_selected_blocks(spark, share):
    documents_df = make_corpus_df(spark, dict.fromkeys("abcdefgh", 1))
    weights_df = cyclic_weights(documents_df, [1])
    mixed_rows = mix_documents(
        documents_df, weights_df, share=share, block_words=1
    ).collect()
    # Each shard is one document of ten one-word blocks, so the seeded block offset is the first sampled word.
    offset_rows = documents_df.selectExpr(
        "doc_id", "text", "pmod(xxhash64(0, md5('+' || source), 0L), 10) AS first"
    ).collect()
    assert any(row.first > 5 for row in offset_rows)
    for doc_id, text, start in offset_rows:
        chunks = [row.text for row in mixed_rows if row.doc_id == doc_id]
        assert all(chunk in text and chunk == chunk.strip() for chunk in chunks)
        assert sorted(" ".join(chunks).split()) == sorted(
            (text.split() * 3)[start : start + round(10 * share)]
        )


def test_tiny_source_in_skewed_corpus_meets_target_without_changing_block_size(spark):
    documents_df = make_corpus_df(spark, {"large": 30_000, "tiny": 1})
    plan_pdf = to_pandas(plan_mixture(documents_df, cyclic_weights(documents_df)))
    assert plan_pdf.groupby("source").taken.sum().to_dict() == {
        "large": 299_980,
        "tiny": 30,
    }
    shards_pdf = (
        plan_pdf[plan_pdf.source == "large"]
        .groupby("shard")
        .agg({"quota": "first", "taken": "sum"})
    )
    assert shards_pdf.quota.sum() == round(300_010 / 1024)
    assert (
        shards_pdf.taken != 1024 * shards_pdf.quota
    ).sum() == 1, "one part block settles the remainder"


@pytest.mark.parametrize("whole_documents", [False, True])
def test_sampled_word_counts_match_brute_force_cyclic_window(spark, whole_documents):
    rng = random.Random(1)
    sources = [
        f"s{i}"
        for i, n in enumerate([1, 1, 2, 2, 3, 5, 8, 13, 40, 150])
        for _ in range(n)
    ]
    rows = [
        (doc_id, "w " * rng.choice([0, 1, 5, 30, 200]), source)
        for doc_id, source in enumerate(sources)
    ]
    documents_df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "xxhash64(0, doc_id, xxhash64(text)) AS turn"
    )
    settings = {
        "share": 0.6,
        "block_words": 8,
        "shard_documents": 20,
        "whole_documents": whole_documents,
    }
    plan_df = plan_mixture(documents_df, cyclic_weights(documents_df), **settings)
    exact_plan_pdf = to_pandas(
        plan_mixture(
            documents_df,
            cyclic_weights(documents_df),
            **settings | {"whole_documents": False},
        )
    )
    rows = to_pandas(
        plan_df.selectExpr("*", "xxhash64(0, md5('+' || source), shard) AS lot")
    ).sort_values("turn")

    for shard_key, n_words in (
        exact_plan_pdf.groupby(["source", "shard"]).taken.sum().items()
    ):
        shard_pdf = rows.groupby(["source", "shard"]).get_group(shard_key)
        sizes = shard_pdf["size"].to_numpy()
        start_offset = shard_pdf.lot.iloc[0] % max(-(-sizes.sum() // 8), 1) * 8
        expected_counts = brute_force.count_cyclic_window_words(
            sizes, start_offset, n_words
        )
        if not whole_documents:
            assert shard_pdf.taken.tolist() == expected_counts
            continue
        rounding_options = [
            {n - n % size, n + -n % size} if size else {0}
            for n, size in zip(expected_counts, sizes, strict=True)
        ]
        assert tuple(shard_pdf.taken) in product(*rounding_options)
        assert abs(shard_pdf.taken.sum() - n_words) == min(
            abs(sum(counts) - n_words) for counts in product(*rounding_options)
        )


def test_duplicate_rows_are_all_counted_and_sampled_equally(spark):
    documents_df = create_local_df(spark, [(1, "a b c d", "web")] * 500, SCHEMA)
    plan_df = plan_mixture(documents_df, cyclic_weights(documents_df), share=1.5)
    assert rows_of(plan_df.groupBy("source_size", "taken").count()) == [(2000, 6, 500)]


def test_mixing_does_not_shuffle_text_column(spark):
    documents_df = make_corpus_df(spark, {"a": 5, "b": 5})
    mixed_df = mix_documents(documents_df, cyclic_weights(documents_df))
    assert not re.search(r"\) Exchange\nInput .*\btext#", get_physical_plan(mixed_df))


def test_hot_source_is_apportioned_hierarchically_by_shard_group(spark, monkeypatch):
    monkeypatch.setattr("cohortcast.llm.mixing.DISTRICT_SHARDS", 4)
    documents_df = make_corpus_df(spark, {"hot": 300})
    plan_df = plan_mixture(
        documents_df,
        cyclic_weights(documents_df),
        share=0.49,
        block_words=7,
        shard_documents=20,
    )
    shards_pdf = (
        to_pandas(plan_df)
        .groupby("shard")
        .agg({"size": "sum", "quota": "first", "taken": "sum"})
    )
    sizes_by_group = [
        sizes.tolist() for _, sizes in shards_pdf["size"].groupby(shards_pdf.index // 4)
    ]
    group_quotas = brute_force.sainte_lague(list(map(sum, sizes_by_group)), 210)
    assert len(sizes_by_group) == 4
    assert shards_pdf.quota.tolist() == [
        n
        for shard_quotas in map(brute_force.sainte_lague, sizes_by_group, group_quotas)
        for n in shard_quotas
    ]
    assert shards_pdf.taken.sum() == 1470


def test_sampling_depends_on_seed_but_not_partitioning_or_row_order(
    spark, without_broadcasts
):
    documents_df = make_corpus_df(spark, {"a": 200, "b": 50})

    def get_sampled_counts(df, seed):
        plan_df = plan_mixture(df, cyclic_weights(df), seed=seed, shard_documents=64)
        return rows_of(plan_df.select("doc_id", "taken"))

    assert (
        get_sampled_counts(documents_df.repartition(5), 1)
        == get_sampled_counts(documents_df.orderBy("text"), 1)
        != get_sampled_counts(documents_df, 2)
    )


def test_samples_nothing_from_corpus_without_words(spark):
    documents_df = create_local_df(spark, [(1, None, "a"), (2, " ", None)], SCHEMA)
    plan_df = plan_mixture(documents_df, cyclic_weights(documents_df))
    assert (
        rows_of(plan_df.select("size", "source_size", "target", "taken"))
        == [(0, 0, 0.0, 0)] * 2
    )
