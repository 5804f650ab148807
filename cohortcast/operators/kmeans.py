"""K-means on standardised columns, batching multiple initialisations into each pass over the distinct points.

MLlib's ``KMeans`` runs one initialisation at a time and does not accept initial centres, so a sweep over five
values of k with ten initialisations each would take fifty separate fits.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.functions.sql import quoted
from cohortcast.operators.block_sums import BlockAggregator
from cohortcast.operators.points import Scaler, distinct_points, fit_scaler
from cohortcast.runtime import run_concurrently, create_local_df

log = logging.getLogger(__name__)

DEFAULT_N_STARTS = 10
MAX_ITERATIONS = 300
# Runs are compared once their total squared centre shift falls below this; the best then continues to convergence.
COMPARISON_TOLERANCE = 1e-4
# Smaller than the shift caused by reassigning one row, but larger than floating-point noise from summation order.
CONVERGENCE_TOLERANCE = 1e-26


@dataclass(frozen=True)
class Segments:
    """Cluster centres in original units, indexed from 0, and the scaler used to compute distances.

    ``means`` holds the cluster means if they differ from the centres, which happens when a fit stops before converging.
    """

    scaler: Scaler
    centers: Sequence[Sequence[float]]
    means: Sequence[Sequence[float]] | None = None

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``care_cluster``, the index of the nearest centre (the lowest on a tie), and ``sq_distance``.

        ``sq_distance`` is the squared distance to the cluster's mean if ``means`` is set, and otherwise to its centre.
        """
        assigned_df = (
            df.withColumn("_distances", self._distances(self.centers))
            .withColumn("sq_distance", F.array_min("_distances"))
            .withColumn(
                "care_cluster",
                F.expr(
                    "coalesce(CAST(array_position(_distances, sq_distance) AS INT) - 1, 0)"
                ),
            )
            .drop("_distances")
        )
        if self.means is None:
            return assigned_df
        return assigned_df.withColumn(
            "sq_distance", self._distances(self.means)[F.col("care_cluster")]
        )

    def _distances(self, points: Sequence[Sequence[float]]) -> Column:
        return F.expr(
            f"array({', '.join(map(self.scaler.squared_distance_sql, points))})"
        )


class ClusteringState(NamedTuple):
    """The state of one k-means run. ``assigned_by`` holds the centres used in the last assignment step; ``centers``
    are the means of the resulting clusters, in original units, and ``sizes`` and ``inertias`` describe those clusters.
    """

    centers: np.ndarray
    sizes: np.ndarray | None = None
    inertias: np.ndarray | None = None
    assigned_by: np.ndarray | None = None
    shift: float = np.inf
    n_iterations: int = 0


class KMeans:
    """Fits k-means on the weighted distinct points of a DataFrame. ``columns`` must not contain nulls."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self.scaler, self.points = run_concurrently(
            df.sparkSession,
            lambda: fit_scaler(df, columns),
            lambda: distinct_points(df, columns),
        )
        # Derive random draws from each point's hash, truncated to fit a double, so they are independent of partitioning.
        hashed_df = self.points.withColumn(
            "_hash", F.shiftrightunsigned(F.xxhash64(*columns), 11)
        )
        self._blocks = BlockAggregator(hashed_df, [*columns, "weight", "_hash"])

    def segments(self, clustering: ClusteringState) -> Segments:
        """Convert a fitted clustering to ``Segments`` for assigning rows to clusters."""
        if clustering.shift <= CONVERGENCE_TOLERANCE:
            return Segments(self.scaler, clustering.centers.tolist())
        return Segments(
            self.scaler, clustering.assigned_by.tolist(), clustering.centers.tolist()
        )

    def center_table(self, clustering: ClusteringState) -> DataFrame:
        """Return one row per ``care_cluster`` with ``n_rows``, its centre in original units, and its ``inertia``."""
        clusters = enumerate(
            zip(clustering.centers, clustering.sizes, clustering.inertias, strict=True)
        )
        rows = [
            (cluster_id, round(size), *center, inertia)
            for cluster_id, (center, size, inertia) in clusters
        ]
        center_ddl = ", ".join(
            f"{quoted(column)} double" for column in self.scaler.columns
        )
        return create_local_df(
            self.points.sparkSession,
            rows,
            f"care_cluster int, n_rows bigint, {center_ddl}, inertia double",
        )

    def refine(
        self, centers: Sequence[Sequence[float]], max_iterations: int = MAX_ITERATIONS
    ) -> ClusteringState:
        """Iterate from the given centres until convergence. Indices are preserved; empty clusters keep their centres."""
        return self._finish(
            [ClusteringState(np.array(centers, dtype=float))], max_iterations
        )[0]

    def fit(
        self,
        k_values: Sequence[int],
        n_starts: int = DEFAULT_N_STARTS,
        seed: int = presets.SEED,
        max_iterations: int = MAX_ITERATIONS,
    ) -> list[ClusteringState]:
        """Return the best of ``n_starts`` k-means++ runs for each value of k. Every step uses all points.

        Each run is limited to ``max_iterations`` in total. Clusters are numbered from lowest to highest utilisation.
        """
        initial_centers = self._seed(
            [k for k in k_values for _ in range(n_starts)], np.random.default_rng(seed)
        )
        states = self._iterate(
            list(map(ClusteringState, initial_centers)),
            COMPARISON_TOLERANCE,
            max_iterations,
        )
        states_per_k = (
            [state for state in states if len(state.centers) == k] for k in k_values
        )
        best_states = [
            min(
                group,
                key=lambda state: ((state.sizes == 0).sum(), state.inertias.sum()),
            )
            for group in states_per_k
        ]
        return [
            self._renumbered(state)
            for state in self._finish(best_states, max_iterations)
        ]

    def _seed(
        self, k_values: Sequence[int], rng: np.random.Generator
    ) -> list[np.ndarray]:
        """Initialise all runs with greedy k-means++. Per centre, one pass samples candidates and another scores them."""
        n_columns = len(self.scaler.columns)
        n_candidates = 2 + int(np.log(max(k_values)))
        initial_centers = [np.empty((0, n_columns)) for _ in k_values]
        for n_chosen in range(max(k_values)):
            active_runs = [i for i, k in enumerate(k_values) if k > n_chosen]
            chosen = [initial_centers[i] for i in active_runs]
            salts = rng.integers(
                2**64,
                size=(len(active_runs), n_candidates if n_chosen else 1),
                dtype=np.uint64,
            )
            sample_kernel = partial(
                _sample_candidate_centers,
                chosen=chosen,
                salts=salts,
                scaler=self.scaler,
            )
            samples = self._blocks.total(
                sample_kernel,
                (*salts.shape, 1 + n_columns),
                _merge_candidate_samples,
                np.inf,
            )
            candidates = np.nan_to_num(samples[..., 1:], posinf=0)
            inertia_kernel = partial(
                _compute_candidate_inertias,
                chosen=chosen,
                options=candidates,
                scaler=self.scaler,
            )
            inertias = (
                self._blocks.total(inertia_kernel, salts.shape)
                if n_chosen
                else np.zeros(salts.shape)
            )
            for i, run_candidates, best_index in zip(
                active_runs, candidates, inertias.argmin(axis=1), strict=True
            ):
                initial_centers[i] = np.vstack(
                    [initial_centers[i], run_candidates[best_index]]
                )
        return initial_centers

    def _iterate(
        self,
        initial_states: Sequence[ClusteringState],
        tolerance: float,
        max_iterations: int,
    ) -> list[ClusteringState]:
        """Apply Lloyd's algorithm to all runs at once. Each pass over the points is one iteration of every active run."""
        inverse_sds = np.array(self.scaler.inverse_sds)
        states = list(initial_states)

        def is_active(state: ClusteringState) -> bool:
            return state.shift > tolerance and state.n_iterations < max_iterations

        while active_runs := [i for i, state in enumerate(states) if is_active(state)]:
            trials = [states[i].centers for i in active_runs]
            shape = (len(trials), max(map(len, trials)), len(inverse_sds) + 2)
            kernel = partial(
                _cluster_sums_per_trial, trials=trials, scaler=self.scaler, shape=shape
            )
            for i, sums in zip(
                active_runs, self._blocks.total(kernel, shape), strict=True
            ):
                states[i] = _update_centers(states[i], sums, inverse_sds)
        return states

    def _finish(
        self, initial_states: Sequence[ClusteringState], max_iterations: int
    ) -> list[ClusteringState]:
        final_states = self._iterate(
            initial_states, CONVERGENCE_TOLERANCE, max_iterations
        )
        for state in final_states:
            if state.shift > CONVERGENCE_TOLERANCE:
                log.warning(
                    "%d centres still moved after %d iterations",
                    len(state.centers),
                    max_iterations,
                )
        return final_states

    def _renumbered(self, state: ClusteringState) -> ClusteringState:
        order = np.argsort(state.centers @ self.scaler.inverse_sds, kind="stable")
        per_cluster_fields = ("centers", "sizes", "inertias", "assigned_by")
        return state._replace(
            **{name: getattr(state, name)[order] for name in per_cluster_fields}
        )


def fit_segments(
    df: DataFrame,
    columns: Sequence[str],
    k: int = presets.SEGMENT_COUNT,
    n_starts: int = DEFAULT_N_STARTS,
    seed: int = presets.SEED,
) -> Segments:
    """Standardise the columns and fit ``k`` segments, keeping the best of ``n_starts`` runs."""
    kmeans = KMeans(df, columns)
    return kmeans.segments(kmeans.fit([k], n_starts, seed)[0])


def _squared_distances(
    points: np.ndarray, centers: np.ndarray, inverse_sds: np.ndarray
) -> np.ndarray:
    """Return scaled squared distances with shape (n_centers, n_points). ``points`` has shape (n_columns, n_points)."""
    return np.square((points - centers[:, :, None]) * inverse_sds[:, None]).sum(axis=1)


def _cluster_sums(
    points: np.ndarray,
    weights: np.ndarray,
    centers: np.ndarray,
    inverse_sds: np.ndarray,
) -> np.ndarray:
    """Return each cluster's weighted coordinate sums, total weight and weighted sum of squared distances."""
    distances = _squared_distances(points, centers, inverse_sds)
    labels = distances.argmin(axis=0)
    terms = (*(points * weights), weights, distances.min(axis=0) * weights)
    return np.column_stack([np.bincount(labels, term, len(centers)) for term in terms])


def _cluster_sums_per_trial(
    block: dict[str, np.ndarray],
    trials: Sequence[np.ndarray],
    scaler: Scaler,
    shape: tuple[int, ...],
) -> np.ndarray:
    points = np.array([block[column] for column in scaler.columns])
    sums = np.zeros(shape)
    for trial_sums, centers in zip(sums, trials, strict=True):
        trial_sums[: len(centers)] = _cluster_sums(
            points, block["weight"], centers, np.array(scaler.inverse_sds)
        )
    return sums


def _update_centers(
    state: ClusteringState, sums: np.ndarray, inverse_sds: np.ndarray
) -> ClusteringState:
    """Update each centre to the mean of its assigned points."""
    centers = state.centers
    cluster_sums = sums[: len(state.centers)]
    sizes = cluster_sums[:, -2]
    old_inertias = cluster_sums[:, -1]
    means = np.divide(
        cluster_sums[:, :-2],
        sizes[:, None],
        out=centers.copy(),
        where=sizes[:, None] > 0,
    )
    shifts = np.square((means - centers) * inverse_sds).sum(axis=1)
    inertias = np.maximum(old_inertias - sizes * shifts, 0)
    return ClusteringState(
        means, sizes, inertias, centers, shifts.sum(), state.n_iterations + 1
    )


def _sample_candidate_centers(
    block: dict[str, np.ndarray],
    chosen: Sequence[np.ndarray],
    salts: np.ndarray,
    scaler: Scaler,
) -> np.ndarray:
    """Draw one weighted sample from the block per run and candidate, returning its sampling key and coordinates.

    Each point's key is exponentially distributed, with a rate of its weight times its squared distance to the nearest
    chosen centre. Taking the minimum key across all blocks therefore gives exactly the k-means++ sampling probabilities.
    """
    points = np.array([block[column] for column in scaler.columns])
    hashes = block["_hash"].astype(np.uint64)
    samples = []
    for centers, run_salts in zip(chosen, salts, strict=True):
        min_distances = (
            _squared_distances(points, centers, np.array(scaler.inverse_sds)).min(
                axis=0
            )
            if len(centers)
            else 1.0
        )
        sampling_keys = -np.log(_hash_to_uniform(hashes ^ run_salts[:, None])) / (
            block["weight"] * np.maximum(min_distances, CONVERGENCE_TOLERANCE)
        )
        samples.append(
            np.column_stack(
                [sampling_keys.min(axis=1), points.T[sampling_keys.argmin(axis=1)]]
            )
        )
    return np.array(samples)


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 finaliser and map them into (0, 1]."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(multiplier)
    return ((hashes >> np.uint64(11)) + 1) / 2**53


def _merge_candidate_samples(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.where(first[..., :1] <= second[..., :1], first, second)


def _compute_candidate_inertias(
    block: dict[str, np.ndarray],
    chosen: Sequence[np.ndarray],
    options: np.ndarray,
    scaler: Scaler,
) -> np.ndarray:
    """Return the block's inertia for each run and candidate if that candidate were added to the chosen centres."""
    points = np.array([block[column] for column in scaler.columns])
    distances_to = partial(
        _squared_distances, points, inverse_sds=np.array(scaler.inverse_sds)
    )
    min_distances = (
        np.minimum(distances_to(candidates), distances_to(centers).min(axis=0))
        for centers, candidates in zip(chosen, options, strict=True)
    )
    return np.array(
        [run_distances @ block["weight"] for run_distances in min_distances]
    )
