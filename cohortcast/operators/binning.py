"""Compute candidate split thresholds for decision trees and encode rows as compact bin codes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

MIN_SAMPLE_ROWS = 10_000
MAX_CODE_VALUES = 256


class BinPosition(NamedTuple):
    """The location of a term's bin index in an encoded row: the code index and the place value within that code."""

    code: int
    place: int
    n_bins: int


class Binning:
    """Bin thresholds per term. Terms with few bins are packed into one mixed-radix code and share one histogram."""

    def __init__(self, thresholds: Sequence[np.ndarray]):
        self.thresholds = thresholds
        self.digits = []
        code_sizes = []
        self.width = max(
            MAX_CODE_VALUES,
            *(len(term_thresholds) + 1 for term_thresholds in thresholds),
        )
        for term_thresholds in thresholds:
            n_bins = len(term_thresholds) + 1
            code = next(
                (
                    code
                    for code, size in enumerate(code_sizes)
                    if size * n_bins <= self.width
                ),
                len(code_sizes),
            )
            if code == len(code_sizes):
                code_sizes.append(1)
            self.digits.append(BinPosition(code, code_sizes[code], n_bins))
            code_sizes[code] *= n_bins
        self.n_codes, self.dtype = len(code_sizes), np.min_scalar_type(self.width - 1)

    def encode(self, terms: np.ndarray) -> np.ndarray:
        """Encode rows of terms as an (n_codes, n_rows) matrix. A value equal to a threshold falls in the lower bin."""
        codes = np.zeros((self.n_codes, len(terms)), self.dtype)
        for values, term_thresholds, position in zip(
            terms.T, self.thresholds, self.digits, strict=True
        ):
            if len(term_thresholds):
                bins = (
                    ~(values <= term_thresholds[0])
                    if len(term_thresholds) == 1
                    else np.searchsorted(term_thresholds, values)
                )
                codes[position.code] += bins.astype(codes.dtype) * position.place
        return codes

    def bins(self, term: int) -> np.ndarray:
        """Return the term's bin index for every possible value of its code."""
        position = self.digits[term]
        return np.arange(self.width) // position.place % position.n_bins


def to_term_matrix(terms: pa.Array, n_terms: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix."""
    return terms.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_terms)


def fit_binning(
    rows: DataFrame, terms: Column, n_terms: int, n_rows: int, max_bins: int, seed: int
) -> Binning:
    """Compute the candidate splits that MLlib's trees would use for the ``terms`` arrays, as currently partitioned.

    The splits are quantiles of a sample of about ``max_bins`` squared rows, regardless of table size.
    """
    n_bins = min(max_bins, n_rows)
    fraction = min(1.0, max(n_bins**2, MIN_SAMPLE_ROWS) / n_rows)
    sampled_df = _sample_with_mllib(rows, fraction, seed) if fraction < 1 else rows
    sample = to_term_matrix(
        sampled_df.select(terms).toArrow().column(0).combine_chunks(), n_terms
    )
    return Binning(
        [
            _compute_bin_thresholds(values, fraction * n_rows, n_bins)
            for values in sample.T
        ]
    )


def _sample_with_mllib(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib for this seed. PySpark's samplers select other rows, which would change the trees."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _compute_bin_thresholds(
    sample: np.ndarray, expected_rows: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that split the values into similarly sized bins. The sample is zero-padded to its expected size."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    n_zeros = expected_rows - counts.sum()
    if n_zeros > np.finfo(float).eps * counts.sum() * 100:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    thresholds = []
    target = stride = expected_rows / n_bins
    for midpoint, count_below, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:], strict=False
    ):
        if abs(count_below - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)
