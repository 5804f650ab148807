"""Class-balanced logistic regression with an L2 penalty.

The design matrix is tall and skinny, and its full sets of one-hot columns are collinear. MLlib's L-BFGS
needs dozens of passes over such data for each model. Newton's method needs about six, and here those
passes are shared by the models of all folds.
"""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import require_columns
from cohortcast.operators.block_sums import BlockAggregator
from cohortcast.operators.encoding import InputSpec, Term, encode_block, fit_encodings
from cohortcast.operators.order_statistics import Parts
from cohortcast.operators.sampling import class_sizes
from cohortcast.operators.scoring import INTERCEPT, LogisticModel
from cohortcast.runtime import run_concurrently

log = logging.getLogger(__name__)

MAX_PASSES = 100
# Newton's method converges quadratically, so the remaining error is negligible after a step this small.
STEP_TOLERANCE = 1e-4

_LABEL, _PART = "_label", "_part"


class TrainingSet(NamedTuple):
    """One model's training set: its encoded terms, class counts, and the parts (e.g. folds) it includes."""

    terms: tuple[Term, ...]
    class_sizes: tuple[int, int]
    parts: Parts = None


def build_training_sets(
    df: DataFrame,
    spec: InputSpec,
    label: str,
    part: str | None = None,
    training_parts: Sequence[Parts] = (None,),
) -> list[TrainingSet]:
    """Fit the feature encoding and compute the class counts for each training set."""
    encodings, class_counts = run_concurrently(
        df.sparkSession,
        lambda: fit_encodings(df, spec, part, training_parts),
        lambda: class_sizes(df, label, part, training_parts),
    )
    return list(
        map(
            TrainingSet,
            (encoding.terms for encoding in encodings),
            class_counts,
            training_parts,
        )
    )


def pack_rows(
    df: DataFrame, feature_cols: Sequence[str], label: str, part: str | None = None
) -> BlockAggregator:
    """Pack the raw feature, label and part columns into blocks for ``fit_coefficients``."""
    require_columns(df, [*feature_cols, label], "fit a classifier")
    internal_cols = {_LABEL: F.col(label), _PART: F.col(part) if part else F.lit(0)}
    return BlockAggregator(
        df.withColumns(internal_cols), [*feature_cols, *internal_cols]
    )


def fit_logistic(
    training: DataFrame, spec: InputSpec, label: str, penalty: float = 1.0
) -> LogisticModel:
    """Fit the feature encoding and the coefficients on ``training``, which should be cheap to rescan."""
    return fit_logistic_models(training, spec, label, None, [None], penalty)[0]


def fit_logistic_models(
    df: DataFrame,
    spec: InputSpec,
    label: str,
    part: str | None,
    training_parts: Sequence[Parts],
    penalty: float = 1.0,
) -> list[LogisticModel]:
    """Fit one model per training set, each given as a set of values of the integer column ``part``."""
    training_sets, blocks = run_concurrently(
        df.sparkSession,
        lambda: build_training_sets(df, spec, label, part, training_parts),
        lambda: pack_rows(df, spec.columns, label, part),
    )
    return fit_coefficients(blocks, training_sets, penalty)


def fit_coefficients(
    blocks: BlockAggregator, training_sets: Sequence[TrainingSet], penalty: float = 1.0
) -> list[LogisticModel]:
    """Fit several models using shared passes over the data.

    Each minimises its class-balanced sum of log losses plus ``penalty`` times half the sum of squared
    coefficients. The intercept is not penalised.
    """
    n_terms = max(len(training.terms) for training in training_sets)
    solvers = [_NewtonSolver(training, penalty) for training in training_sets]
    for n_passes in range(MAX_PASSES):
        active_solvers = [solver for solver in solvers if not solver.converged]
        if not active_solvers:
            log.info("Fitted %d logistic model(s) in %d passes", len(solvers), n_passes)
            return [solver.model() for solver in solvers]
        trials = [(solver.training, solver.weights) for solver in active_solvers]
        shape = (len(active_solvers), n_terms + 2, n_terms + 2)
        sums = blocks.total(
            partial(_compute_loss_derivatives, trials=trials, shape=shape), shape
        )
        for solver, model_sums in zip(active_solvers, sums, strict=True):
            n_weights = len(solver.weights)
            solver.advance(
                loss=model_sums[-1, -1],
                gradient=model_sums[-1, :n_weights],
                hessian=model_sums[:n_weights, :n_weights],
            )
    raise RuntimeError(f"The logistic fit did not converge in {MAX_PASSES} passes")


class _NewtonSolver:
    """Newton solver for one model's weights (intercept last). Halves any step that increases the objective."""

    def __init__(self, training: TrainingSet, penalty: float):
        self.training = training
        self.penalties = np.append(np.full(len(training.terms), penalty), 0.0)
        self.weights = self.best_weights = np.zeros(len(self.penalties))
        self.best_objective = np.inf
        self.converged = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        objective = loss + self.penalties @ self.weights**2 / 2
        if not np.isfinite(objective):
            raise ValueError(
                "Cannot fit the model: an input is infinite, or missing without a fill value"
            )
        if objective > self.best_objective * (1 + 1e-10):
            self.weights = (self.weights + self.best_weights) / 2
            return
        self.best_weights, self.best_objective = self.weights, objective
        step = np.linalg.solve(
            hessian + np.diag(self.penalties), gradient + self.penalties * self.weights
        )
        self.weights = self.weights - step
        self.converged = np.abs(step).max() < STEP_TOLERANCE

    def model(self) -> LogisticModel:
        *coefficients, intercept = self.weights.tolist()
        return LogisticModel(self.training.terms, tuple(coefficients), intercept)


def _compute_loss_derivatives(
    block: dict[str, np.ndarray],
    trials: Sequence[tuple[TrainingSet, np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return a square matrix per model: the block's Hessian at the top left, its gradient and loss in the last row."""
    sums = np.zeros(shape)
    for model_sums, (training, weights) in zip(sums, trials, strict=True):
        rows = block
        if training.parts is not None:
            row_indices = np.flatnonzero(np.isin(block[_PART], list(training.parts)))
            rows = {name: values[row_indices] for name, values in block.items()}
        labels = rows[_LABEL]
        design = encode_block(
            (*training.terms, Term(INTERCEPT)), rows | {INTERCEPT: np.ones(len(labels))}
        )
        class_counts = np.array(training.class_sizes)
        sample_weight = (class_counts.sum() / (2 * class_counts))[labels.astype(int)]
        log_odds = weights @ design
        softplus = np.logaddexp(0, log_odds)
        probability = np.exp(log_odds - softplus)
        model_sums[-1, -1] = sample_weight @ (softplus - labels * log_odds)
        model_sums[-1, : len(weights)] = design @ (
            sample_weight * (probability - labels)
        )
        design *= np.sqrt(sample_weight * probability * (1 - probability))
        model_sums[: len(weights), : len(weights)] = design @ design.T
    return sums
