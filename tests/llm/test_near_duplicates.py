import random
from itertools import chain, combinations_with_replacement, pairwise

import pytest
from pyspark.sql import functions as F

from cohortcast.llm.components import connected_components
from cohortcast.llm.near_duplicates import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
    shingle_fingerprint,
)
from cohortcast.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_clustered_fingerprints,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import get_physical_plan, rows_of


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_finds_every_near_duplicate_pair_exactly_once(spark, max_distance):
    fingerprints = make_clustered_fingerprints(
        random.Random(max_distance), n_clusters=12, per_cluster=25
    )
    pairs_df = find_near_duplicate_pairs(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), max_distance
    )
    assert sorted(
        tuple(sorted(pair)) for pair in pairs_df.collect()
    ) == brute_force.near_pairs(fingerprints, max_distance)


def test_fingerprint_of_repeated_shingle_equals_shingle_hash(spark):
    texts_df = create_local_df(
        spark,
        zip("a " * (n + 2) for n in (1, 255, 256, 257, 512, 70_000)),
        "text string",
    )
    result_df = texts_df.coalesce(1).select(
        shingle_fingerprint(F.col("text")) == F.xxhash64(F.lit("a a a"))
    )
    assert rows_of(result_df) == [(True,)] * 6


def test_pairs_fingerprint_with_all_neighbors_within_hamming_distance_two(spark):
    center = 0x1234_5678_9ABC_DEF1
    neighbors = {
        brute_force.signed(center ^ (1 << bit_a | 1 << bit_b))
        for bit_a in range(64)
        for bit_b in range(64)
    }
    pairs_df = find_near_duplicate_pairs(
        create_local_df(spark, zip([center, *neighbors]), "fingerprint long")
    )
    assert (
        pairs_df.filter(f"{center} IN (left, right)").count() == len(neighbors) == 2080
    )


def test_prunes_isolated_fingerprints_before_pair_generation(spark):
    rng = random.Random(4)
    random_fingerprints = [brute_force.signed(rng.getrandbits(64)) for _ in range(2000)]
    near_pair = [random_fingerprints[0], random_fingerprints[0] ^ 0b101]
    pairs_df = find_near_duplicate_pairs(
        create_local_df(
            spark,
            zip([*random_fingerprints, *random_fingerprints[:50], *near_pair]),
            "fingerprint long",
        )
    )
    assert [sorted(pair) for pair in pairs_df.collect()] == [sorted(near_pair)]
    assert rows_of(spark.read.parquet(*pairs_df.inputFiles())) == sorted(zip(near_pair))


def test_finds_isolated_pair_for_any_one_or_two_bit_difference(spark):
    rng, expected_pairs = random.Random(5), []
    for bit_a, bit_b in combinations_with_replacement(range(64), 2):
        fingerprint = rng.getrandbits(64)
        expected_pairs.append(
            sorted(
                map(
                    brute_force.signed,
                    (fingerprint, fingerprint ^ (1 << bit_a | 1 << bit_b)),
                )
            )
        )
    pairs_df = find_near_duplicate_pairs(
        create_local_df(spark, zip(chain(*expected_pairs)), "fingerprint long")
    )
    assert sorted(map(sorted, pairs_df.collect())) == sorted(expected_pairs)


@pytest.mark.parametrize("fingerprints", [[], [None, None], [0, 0, None, -1, -1]])
def test_null_and_duplicate_fingerprints_produce_no_pairs(spark, fingerprints):
    assert find_near_duplicate_pairs(
        create_local_df(spark, zip(fingerprints), "fingerprint long")
    ).isEmpty()


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="block tables"):
        find_near_duplicate_pairs(create_local_df(spark, [], "fingerprint long"), 4)


def test_connected_components_on_chain_star_and_cycle_graphs(spark, without_broadcasts):
    edges = [
        *pairwise(range(60)),
        *((100, leaf) for leaf in range(101, 400)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-3, -1),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "left long, right long")
    )
    nodes_by_root = {}
    for node, root in components_df.collect():
        nodes_by_root.setdefault(root, set()).add(node)
    assert sorted(map(sorted, nodes_by_root.values())) == [
        [-3, -2, -1],
        list(range(60)),
        list(range(100, 400)),
    ]
    assert all(root in nodes for root, nodes in nodes_by_root.items())


def test_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, "TWO\nwords"]
    for _ in range(4):
        texts.append(random_text(rng, 500))
        for _ in range(15):
            texts.append(replace_random_words(rng, texts[-1], rng.randrange(2)))
    rng.shuffle(texts)
    fingerprints = list(map(brute_force.shingle_fingerprint, texts))
    components = brute_force.components(
        fingerprints, brute_force.near_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, fingerprint, min(map(fingerprints.index, components[fingerprint])))
        for doc_id, fingerprint in enumerate(fingerprints)
    ]

    groups_df = group_near_duplicates(make_documents_df(spark, texts))
    assert (
        rows_of(groups_df.select("doc_id", "fingerprint", "component_id")) == expected
    )
    assert any(
        ((fingerprint ^ fingerprints[component_id]) % 2**64).bit_count() > 2
        for _, fingerprint, component_id in expected
    ), "needs a chain of links"


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "p q r"),
        (7, "P q r"),
        (7, "P q r"),
        (7, "s t u"),
        (None, "v w x"),
        (9, None),
        (8, " "),
    ]
    deduped_df = drop_near_duplicates(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    assert rows_of(deduped_df) == [
        (None, "v w x"),
        (7, "P q r"),
        (7, "s t u"),
        (8, " "),
    ]


def test_deduplicates_trimmed_documents_via_original_text(spark):
    """The first three originals differ only in whitespace and case. Row 2 has a line that its original lacks."""
    originals_df = make_documents_df(
        spark, ["a b c\nd e f", "a b c\nD E F", "a b c d\ne f", "g h i\nj k l"]
    )
    rows = [
        (0, "a b c\nd e f"),
        (1, "D E F"),
        (2, "e f\nnew"),
        (3, "j k l"),
        (4, "J  K  L"),
    ]
    deduped_df = drop_near_duplicates(
        create_local_df(spark, rows, "doc_id long, text string"), originals=originals_df
    )
    assert rows_of(deduped_df) == [rows[0], rows[2], rows[3]]
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
