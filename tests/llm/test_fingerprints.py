import random

import pytest
from pyspark.sql import functions as F

from cohortcast.llm import fingerprints
from cohortcast.llm.revisions import compare_revisions
from cohortcast.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_clustered_fingerprints,
    collect_column_by_id,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import rows_of


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(400)) for _ in range(30)),
    ]
    actual = collect_column_by_id(
        fingerprints.fingerprint_documents(make_documents_df(spark, texts)),
        "fingerprint",
    )
    assert actual == list(map(brute_force.term_fingerprint, texts))
    assert actual[:4] == [0] * 4


def test_similarity_decreases_as_more_words_are_edited(spark):
    rng = random.Random(2)
    text = random_text(rng, 600)
    fingerprints_df = fingerprints.fingerprint_documents(
        make_documents_df(
            spark, [replace_random_words(rng, text, n) for n in (0, 3, 150, 6000)]
        )
    )
    similarity = fingerprints.likeness(
        F.col("fingerprint"), F.lit(brute_force.term_fingerprint(text))
    )
    same, close, far, unrelated = collect_column_by_id(
        fingerprints_df.withColumn("likeness", similarity), "likeness"
    )
    assert 1 == same >= close > 0.9 > far > unrelated


@pytest.mark.parametrize(
    ("radius", "slice_size", "key_blocks"),
    [(0, 256, 3), (3, 256, 3), (3, 7, 3), (5, 20, 3), (2, 9, 5)],
)
def test_block_tables_find_every_near_pair_exactly_once(
    spark, monkeypatch, radius, slice_size, key_blocks
):
    monkeypatch.setattr(fingerprints, "SLICE_FINGERPRINTS", slice_size)
    hashes = make_clustered_fingerprints(
        random.Random(radius), n_clusters=4, per_cluster=120
    )
    pairs_df = fingerprints.near_fingerprints(
        create_local_df(spark, zip(hashes), "fingerprint long"), radius, key_blocks
    )
    assert rows_of(pairs_df) == brute_force.near_pairs(hashes, radius)


def test_neighbours_include_exact_duplicates_and_are_not_transitive(spark):
    rows = [
        (5, 0b0),
        (4, 0b0),
        (3, 0b111),
        (2, 0b11111),
        (1, -1),
        (None, -1),
        (9, 0xFF00),
    ]
    counts_df = fingerprints.count_neighbours(
        create_local_df(spark, rows, "doc_id long, fingerprint long")
    )
    assert rows_of(counts_df.select("doc_id", "n_near", "first_near_id")) == [
        (None, 1, 1),
        (1, 1, 1),
        (2, 1, 2),
        (3, 3, 2),
        (4, 2, 3),
        (5, 2, 3),
        (9, 0, 9),
    ]


def test_hex_has_sixteen_digits_regardless_of_sign(spark):
    hex_df = spark.range(1).select(
        *(
            fingerprints.fingerprint_to_hex(F.lit(value).cast("long"))
            for value in (0, 171, -2)
        )
    )
    assert tuple(hex_df.first()) == ("0" * 16, "0" * 14 + "ab", "f" * 15 + "e")


def test_revisions_are_compared_with_their_sources_and_controls(spark):
    rng = random.Random(3)
    source = random_text(rng, 200)
    control = random_text(rng, 200)
    revised = replace_random_words(rng, source, 40)
    rows = [("twice", revised, 0, 1)] * 2 + [
        ("emptied", None, 0, 9),
        ("orphan", source, 9, 1),
    ]
    revisions_df = create_local_df(
        spark,
        rows,
        "doc_id string, text string, source_ordinal long, control_ordinal long",
    )
    digests = {
        "source_digest": F.xxhash64(F.lit(source)),
        "control_digest": F.xxhash64(F.lit(control)),
    }
    originals_df = make_documents_df(spark, [source, control])
    result_df = compare_revisions(
        originals_df.union(originals_df),
        revisions_df.withColumns(digests | {"n_near": F.lit(7)}),
    )

    source_fp, revised_fp, control_fp = map(
        brute_force.term_fingerprint, (source, revised, control)
    )
    revised_sim, control_sim, empty_sim = (
        1 - ((source_fp ^ fp) % 2**64).bit_count() / 64
        for fp in (revised_fp, control_fp, 0)
    )
    assert rows_of(result_df) == [
        ("emptied", source_fp, 0, empty_sim, None, 1, 0),
        ("orphan", None, source_fp, None, None, None, None),
        *[("twice", source_fp, revised_fp, revised_sim, control_sim, 1, 0)] * 2,
    ]
