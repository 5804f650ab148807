import math
import random

import pytest

from cohortcast.llm import line_dedup, queries
from cohortcast.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from cohortcast.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, collect_column_by_id, make_documents_df
from tests.support import rows_of

LONG_RUNS_ONLY = {"min_lines": 3, "long_line_chars": 200, "frequent_documents": None}


def test_defaults_remove_single_duplicate_line_only_if_long_or_frequent(spark):
    long_line, short_line = "s" * 30, "r" * 29
    cases = [
        ("a\nb\nc", "a\nb\nc", 0, 0),
        ("x\na\nb\ny", "x\ny", 2, 0),
        ("k\n c\r\n\nl\nc", "k\n c\r\n\nl\nc", 0, 0),
        ("m\nn\n-\nm\nn", "m\nn\n-", 2, 0),
        (f"{long_line}\nu\n{long_line}", f"{long_line}\nu", 0, 1),
        (f"{short_line}\nv\n{short_line}", f"{short_line}\nv\n{short_line}", 0, 0),
        (f"{short_line}\nw\n {long_line}", f"{short_line}\nw", 0, 1),
        (f"{long_line}\nu", "", 2, 0),
        ("Read on.", "Read on.", 0, 0),
        *(
            (
                f"Read on.\n{n}\nIn nine texts\n{n}.\nRead on.",
                f"{n}\nIn nine texts\n{n}.",
                0,
                2,
            )
            for n in range(9)
        ),
        *(
            (code, code, 0, 0)
            for code in (f"if {n}:\nelse:\nf({n})\n}}" for n in range(50))
        ),
    ]
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, [case[0] for case in cases])
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert (
        rows_of(deduped_df.select("doc_id", "text", "n_run_lines", "n_single_lines"))
        == expected
    )


def test_query_detects_duplicate_runs_only_via_window_minima(
    spark, tmp_path, monkeypatch
):
    def get_removed_line_counts() -> list[int]:
        return collect_column_by_id(
            queries.deduplicated_lines(spark, str(tmp_path)), "n_removed_lines"
        )

    make_documents_df(
        spark, ["home\nnews\nshop\none", "two\nhome\nnews\nshop"]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert get_removed_line_counts() == [0, 3]
    original_window_minima = line_dedup._window_minima
    monkeypatch.setattr(
        line_dedup,
        "_window_minima",
        lambda lines_df: original_window_minima(lines_df).limit(0),
    )
    assert get_removed_line_counts() == [0, 0]


def test_removes_later_duplicate_runs_and_keeps_short_matches(spark):
    paragraph = "p" * 200
    cases = [
        ("a\nb\nc\nd\ne", "a\nb\nc\nd\ne"),
        ("x\nb\nc\nd\ne\ny", "x\ny"),
        ("a\nb\nz\nd\ne", "a\nb\nz\nd\ne"),
        ("k\n  a\r\n\nb\t\nc", "k\n"),
        ("m\nn\no\n-\nm\nn\no", "m\nn\no\n-"),
        ("r\nr\nr\nr\nr", "r"),
        (f"{paragraph}\n{paragraph[1:]}", f"{paragraph}\n{paragraph[1:]}"),
        (f"{paragraph[1:]}\nu\n{paragraph}", f"{paragraph[1:]}\nu"),
        (None, None),
    ]
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, [before for before, _ in cases]), **LONG_RUNS_ONLY
    )
    assert collect_column_by_id(deduped_df, "text") == [after for _, after in cases]


def test_detects_duplicate_run_whose_lines_first_appear_in_separate_documents(spark):
    earlier_texts = [f"{line}\n{line}\n{line}" for line in "abc"]
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, [*earlier_texts, "a\nb\nc", "x\na\nb\nc"]),
        **LONG_RUNS_ONLY,
    )
    assert collect_column_by_id(deduped_df, "text") == [*earlier_texts, "a\nb\nc", "x"]


@pytest.mark.parametrize("min_lines", [1, 2, 3, 5])
@pytest.mark.parametrize("frequent_documents", [None, 3])
def test_winnowing_matches_brute_force(spark, min_lines, frequent_documents):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "a long line",
        "worded",
        *map(str, range({1: 400, 2: 30, 3: 9, 5: 2}[min_lines])),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(120)),
    ]
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, texts), min_lines, 10, frequent_documents
    )
    actual = [
        row[1:]
        for row in rows_of(deduped_df.select("doc_id", "removed_lines", "n_run_lines"))
    ]
    assert actual == brute_force.find_duplicate_lines(
        texts, min_lines, 10, frequent_documents or math.inf
    )


def test_keeps_shared_header_only_in_first_document(spark, without_broadcasts):
    texts = [f"home\nnews\ncontact\nstory {doc_id}" for doc_id in range(3000)]
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, texts), long_line_chars=None
    )
    assert collect_column_by_id(deduped_df, "text") == [
        texts[0],
        *(f"story {doc_id}" for doc_id in range(1, 3000)),
    ]


def test_drops_only_documents_emptied_by_dedup_and_orders_null_ids_last(spark):
    rows = [
        (None, "a\nb\nc\nd"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (6, "a\nb\n\nc"),
        (7, ""),
        (8, None),
    ]
    deduped_df = drop_repeated_lines(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    assert rows_of(deduped_df) == [
        (None, "d"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (7, ""),
        (8, None),
    ]
