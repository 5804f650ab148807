import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast import presets
from cohortcast.operators import order_statistics, profile
from cohortcast.operators.order_statistics import OrderStatistics, Quantile, Rank
from cohortcast.operators.quantiles import (
    estimated_quantiles,
    exact_quantiles,
    grouped_quantiles,
    ranked_quantiles,
)
from cohortcast.operators.running_totals import add_running_totals
from cohortcast.plans import costs
from cohortcast.plans.inputs import load_cohort_features
from cohortcast.runtime import create_local_df
from tests.samples import NAN
from tests.support import assert_same_rows, rows_of, to_pandas

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def column(spark, values, data_type="double"):
    return create_local_df(spark, [(value,) for value in values], f"x {data_type}")


def get_values_by_rank(df, n):
    values = OrderStatistics(df, ["x"]).values_at(
        Rank("x", position) for position in range(n)
    )
    return [values[Rank("x", position)] for position in range(n)]


def test_quantiles_interpolate_and_skip_missing_values(spark):
    quantile_specs = {
        "least": ("x", 0),
        "median": ("x", 0.5),
        "high": ("x", 0.9),
        "greatest": ("x", 1),
    }
    actual = exact_quantiles(column(spark, [10, None, 2, NAN, 1, 3]), quantile_specs)
    assert actual == pytest.approx(
        {"least": 1, "median": 2.5, "high": 7.9, "greatest": 10}
    )


@pytest.mark.parametrize("method", [exact_quantiles, estimated_quantiles])
@pytest.mark.parametrize("values", [[], [None]])
def test_quantile_is_none_for_empty_or_all_null_input(spark, method, values):
    assert method(column(spark, values), {"median": ("x", 0.5)}) == {"median": None}


@HYPOTHESIS_SETTINGS
@given(st.lists(st.floats(allow_nan=False), min_size=20, max_size=60))
def test_order_statistics_are_exact_for_arbitrary_doubles(spark, values):
    assert get_values_by_rank(column(spark, values), len(values)) == sorted(values)


def test_order_statistics_distinguish_adjacent_and_extreme_doubles(spark):
    values = [1 + n * 2.0**-52 for n in range(20)] + [
        1.001,
        1 + 1e-7,
        1 + 1e-11,
        0.0,
        -0.0,
        5e-324,
        -np.inf,
        np.inf,
    ]
    assert get_values_by_rank(column(spark, values), len(values)) == sorted(values)


def test_integers_beyond_double_precision_stay_exact(spark):
    values = [
        sign * (2**63 - 1 - n) for sign in (1, -1) for n in (*range(10), 10**6, 10**12)
    ] + [-(2**63), 0]
    assert get_values_by_rank(
        column(spark, [*values, None], "bigint"), len(values)
    ) == sorted(values)


def test_quantiles_and_moments_support_subsets_of_groups(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"part": rng.integers(3, size=20_000), "x": rng.normal(50, 1, 20_000)}
    )
    pdf.loc[::3, "x"] = 50.0
    statistics = OrderStatistics(
        create_local_df(spark, pdf.itertuples(index=False), "part int, x double"),
        ["x"],
        "part",
        True,
    )
    queries = [
        Quantile("x", probability, groups)
        for probability in (0.1, 0.5, 0.85)
        for groups in (frozenset([0, 2]), frozenset([1]))
    ]
    for (_, probability, groups), actual in statistics.quantiles(queries).items():
        subset = pdf.x[pdf.part.isin(groups)]
        assert actual == pytest.approx(subset.quantile(probability), rel=1e-14)
        assert statistics.moments("x", groups) == pytest.approx(
            (
                0,
                len(subset),
                subset.mean(),
                subset.var() * (len(subset) - 1),
                subset.min(),
                subset.max(),
            )
        )


@pytest.mark.parametrize(
    "n_groups", [3, order_statistics.MAX_PARTS + 50], ids=["few", "many"]
)
def test_grouped_quantiles_match_pandas_for_any_number_of_groups(spark, n_groups):
    rng = np.random.default_rng(1)
    rows = [
        (f"g{n % n_groups if n % 3 else 0}", float(rng.integers(-50, 500)))
        for n in range(9000)
    ]
    rows += [(f"g{n}", NAN) for n in range(n_groups)] + [("hollow", None), (None, 1.0)]
    groups = pd.DataFrame(rows, columns=["g", "x"]).groupby("g").x
    expected = pd.DataFrame(
        {"low": groups.quantile(0.25), "high": groups.quantile(0.9)}
    ).reset_index()
    df = create_local_df(spark, rows, "g string, x double")
    quantile_specs = {"low": ("x", 0.25), "high": ("x", 0.9)}
    assert_same_rows(grouped_quantiles(df, "g", quantile_specs), expected)
    assert_same_rows(
        ranked_quantiles(df.dropna(subset="g"), "g", quantile_specs), expected
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_window_functions(spark, descending):
    counts_df = spark.range(2000).selectExpr(
        "nullif(id % 3, 0) AS g", "double(id * id % 7919 - 500) AS x", "id % 5 AS n"
    )
    window = f"OVER (PARTITION BY g ORDER BY x {'DESC' if descending else 'ASC'})"
    expected = counts_df.selectExpr(
        "*", f"sum(n) {window}", "sum(n) OVER (PARTITION BY g)", f"lead(n) {window}"
    )
    assert rows_of(
        add_running_totals(counts_df, ["g"], "x", ["n"], descending, with_next=True)
    ) == rows_of(expected)


def test_describe_includes_single_value_and_all_missing_columns(spark):
    rows = [(1, 7, None), (2, None, NAN), (3, None, None), (10, None, None)]
    assert rows_of(
        profile.describe_exact(
            create_local_df(spark, rows, "a double, b double, c double"), "abc"
        )
    ) == [
        ("a", 0, 4, 4.0, pytest.approx(4.0824829), 1.0, 1.75, 2.5, 4.75, 10.0),
        ("b", 3, 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        ("c", 4, 0, None, None, None, None, None, None, None),
    ]


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    df = column(spark, [0, 0, 0, 100]).selectExpr("1 AS g", "x")
    assert rows_of(profile.box_plot_stats(df, "g", "x")) == [
        (1, 4, 0.0, 0.0, 0.0, 25.0, 25.0, 1)
    ]


def test_top_percent_concentration_truncates_ties_at_row_limit(spark):
    assert rows_of(
        profile.top_percent_concentration(column(spark, [5, 5, 5, 0, 25]), "x", [1, 50])
    ) == [
        (1, 1, 25.0, 25.0, 0.625),
        (50, 3, 5.0, 35.0, 0.875),
    ]
    assert rows_of(
        profile.top_percent_concentration(column(spark, [0]), "x", [50])
    ) == [(50, 1, 0.0, 0.0, None)]
    assert profile.top_percent_concentration(column(spark, []), "x", [50]).isEmpty()


def assert_rank_is_close(values, estimate, probability):
    tolerance = 0.001 + 1 / len(values)
    assert (values < estimate).mean() <= probability + tolerance
    assert (values <= estimate).mean() >= probability - tolerance


def test_approx_cost_quantiles_are_within_rank_error_tolerance(spark, data):
    features = to_pandas(
        load_cohort_features(spark, data).select(*presets.ADJUSTED_COSTS)
    )
    estimates = costs.approx_cost_quantiles(spark, data).collect()
    assert len(estimates) == 36
    for measure, percent, n_rows, estimate in estimates:
        assert n_rows == len(features)
        assert_rank_is_close(features[measure], estimate, percent / 100)


def test_approx_labels_are_consistent_with_thresholds(spark, data):
    pdf = to_pandas(costs.approx_outcome_labels(spark, data))
    for label_col, threshold_col, probability in (
        ("latent_event_y2", "latent_cut", 0.85),
        ("high_cost_y2", "high_cut", 0.9),
    ):
        (threshold,) = pdf[threshold_col].unique()
        assert_rank_is_close(pdf.cost_y2_adj, threshold, probability)
        assert (pdf[label_col] == (pdf.cost_y2_adj > threshold)).all()
