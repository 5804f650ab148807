"""Tests that ordered event histories of any length match a sequential reference. All records are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortcast.operators.histories import (
    STEP_COLUMNS,
    EventColumns,
    nest_steps,
    add_step_columns,
)
from cohortcast.plans.events import build_medicine_sequences
from cohortcast.runtime import create_local_df
from tests.samples import layout_files, make_persons_df, save_tables
from tests.support import (
    get_physical_plan,
    read_csv_report,
    rows_of,
    find_unhinted_joins,
)

COLUMNS = EventColumns(["owner"], "period", "number", "item", "amount")
EVENTS_SCHEMA = "owner string, period int, number long, item string, amount double"
LINES_SCHEMA = "line_id long, dataset string, line_text string"
LAYOUTS = {
    "medsp.txt": b"INPUT\n@1 DUPERSID $4.\n@5 PANEL 2.\n@7 RXYEAR 4.\n@11 RXMONTH 4.\n@15 RXNAME $1.\n@16 RXCODE $3.\n"
    b"@19 RXPAID 3.\n;",
    "oldsp.txt": b"INPUT\n@1 RXNAME $1.\n@2 DUPERSID $4.\n@6 PANEL 2.\n@8 RXYEAR 4.\n;",
    "pagesp.txt": b"<html></html>",
}
DATED_LINES = [
    "0001182013   7x007 10",
    "0001182013   2x007  5",
    "0001182013   7x007 10",
    "0001182013 2.0x  7 -9",
    "0001182013  12x    NA",
    "0001182013  12x     1",
    "0003192014   1xab   3",
]
UNDATED_LINES = [
    f"0001182013{month:>4}x009 99" for month in ("0", "13", "2.5", "-9", "", "1E99")
]
NON_COHORT_LINES = [
    "0001182014   1x007 99",
    "0001192013  13x007 99",
    "0005182013   1x007 99",
    "    182013   1x007 99",
]


def compute_expected_steps(events: list[tuple]) -> list[tuple]:
    steps, histories = [], defaultdict(list)
    for owner, period, event_id, item, amount in sorted(
        events, key=lambda event: event[:3]
    ):
        item_periods = [
            prev_period
            for prev_period, prev_item, _ in histories[owner]
            if prev_item == item and item is not None
        ]
        histories[owner].append((period, item, amount))
        _, items, amounts = zip(*histories[owner], strict=True)
        steps.append(
            (
                event_id,
                len(items),
                period - item_periods[-1] if item_periods else None,
                len(set(items) - {None}),
                sum(amounts),
            )
        )
    return sorted(steps)


@pytest.mark.parametrize("max_steps", [1, 60, 10**6])
def test_step_columns_match_reference_for_any_max_steps(spark, max_steps):
    rng = random.Random(max_steps)
    event_ids = [
        -(2**63),
        2**63 - 1,
        *range(2**62, 2**62 + 200),
        *rng.sample(range(-500, 500), 300),
    ]
    owners = ["hot"] * 10 + list("abcdefghijklmnop")
    items = [None, "a", "A", "07", "7", *map(str, range(10, 40))]
    events = [
        (
            rng.choice(owners),
            rng.randint(-2, 12),
            event_id,
            rng.choice(items[: rng.choice([5, 35])]),
            event_id % 9 / 4,
        )
        for event_id in event_ids
    ]
    steps_df = add_step_columns(
        create_local_df(spark, events, EVENTS_SCHEMA), COLUMNS, max_steps
    )
    assert rows_of(steps_df.select("number", *STEP_COLUMNS)) == compute_expected_steps(
        events
    )
    assert [dtype for _, dtype in steps_df.dtypes[-4:]] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert not find_unhinted_joins(steps_df)


def test_short_histories_shuffle_once_and_long_history_spans_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    events_df = session.range(60_000).selectExpr(
        "IF(id % 3 = 0, id, 0) AS owner",
        "1 AS period",
        "id AS number",
        "'same' AS item",
        "1D AS amount",
    )
    assert (
        get_physical_plan(add_step_columns(events_df, COLUMNS)).count(
            "hashpartitioning"
        )
        == 1
    )

    steps_df = add_step_columns(events_df, COLUMNS, max_steps=1000)
    partition_stats = (
        steps_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.max("step_no").alias("last"))
        .collect()
    )
    assert max(stats.last for stats in partition_stats) == 40_001
    assert max(stats.n for stats in partition_stats) < 60_000 / 5


def test_nest_steps_adds_no_extra_row_at_exactly_max_steps(spark):
    owners_df = create_local_df(
        spark,
        [(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None)],
        "id int, owner string",
    )
    steps_df = create_local_df(
        spark,
        [("a", n) for n in (3, 1, 2)] + [("b", 2), ("b", 1)],
        "owner string, step_no long",
    )
    nested_df = nest_steps(owners_df, steps_df, ["owner"], max_steps=2)
    assert not find_unhinted_joins(nested_df)
    assert rows_of(nested_df.select("id", "part", "steps.step_no")) == [
        *((row_id, *part) for row_id in (1, 2) for part in ((0, [1, 2]), (1, [3]))),
        (3, 0, [1, 2]),
        (4, 0, []),
        (5, 0, []),
    ]


def write_input_tables(spark, input_dir, lines: list[tuple[str, str]]) -> str:
    """Write the input tables. Rows 1 and 2 (high cost) are versions of one person, 4 has a null ID and 5 is a child."""
    persons = [
        {},
        {"dupersid": "0001", "cost_y2": 9},
        {"panel": 19, "start_year": 2014},
        {"dupersid": None},
    ]
    return save_tables(
        input_dir,
        person_panel=make_persons_df(spark, *persons, {"age_y1": 9}),
        price_index=create_local_df(
            spark, [(2013, 2.0)], "price_year int, factor double"
        ),
        layout_files=layout_files(spark, LAYOUTS),
        record_lines=create_local_df(
            spark,
            [(line_id, *line) for line_id, line in enumerate(lines)],
            LINES_SCHEMA,
        ),
    )


@pytest.mark.parametrize(("max_steps", "n_saved"), [(100, 4), (4, 6)])
def test_medicine_sequences_match_hand_computed_values(
    spark, tmp_path, max_steps, n_saved
):
    lines = [
        ("med", line) for line in DATED_LINES + UNDATED_LINES + NON_COHORT_LINES
    ] + [("old", "x0001182013"), ("page", "x")]
    actual_df = build_medicine_sequences(
        spark, write_input_tables(spark, tmp_path, lines), f"{tmp_path}/out", max_steps
    )
    history = [
        (1, 1, 2, "007", None, 1, 10.0),
        (2, 3, 2, "7", None, 2, 10.0),
        (3, 0, 7, "007", 5, 2, 30.0),
        (4, 2, 7, "007", 0, 2, 50.0),
        (5, 4, 12, None, None, 2, 50.0),
        (6, 5, 12, None, None, 2, 52.0),
    ]
    expected = [
        (row_id, *step, label) for row_id, label in ((1, 0), (2, 1)) for step in history
    ]
    assert rows_of(actual_df) == [*expected, (3, 1, 6, 1, "ab", None, 1, 3.0, 0)]
    assert [dtype for _, dtype in actual_df.dtypes] == ["bigint"] * 3 + [
        "int",
        "string",
        "int",
        "bigint",
        "double",
        "int",
    ]

    assert (
        spark.read.parquet(f"{tmp_path}/out/medicine_sequences.parquet").count()
        == n_saved
    )
    counts = read_csv_report(tmp_path / "out/medicine_record_counts.csv")
    assert counts.to_dict("records") == [{"n_records": 14, "n_undated": 7}]
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/out/skipped_datasets.parquet").select("dataset")
    ) == [("page",)]


def test_run_without_records_overwrites_output_with_empty_sequences(spark, tmp_path):
    for lines, n_steps in (([("med", DATED_LINES[-1])], 1), ([], 0)):
        assert (
            build_medicine_sequences(
                spark, write_input_tables(spark, tmp_path, lines), f"{tmp_path}/out"
            ).count()
            == n_steps
        )
    saved_df = spark.read.parquet(f"{tmp_path}/out/medicine_sequences.parquet")
    assert rows_of(saved_df) == [
        (1, 0, 0, []),
        (2, 1, 0, []),
        (3, 0, 0, []),
        (4, 0, 0, []),
    ]
