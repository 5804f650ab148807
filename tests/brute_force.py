"""Single-node reference implementations of logic SQL cannot express, kept simple and independent of the library."""

import io
import re
import zipfile
import zlib

import numpy as np
import pandas as pd


def read_archive_lines(content: bytes) -> tuple[str, list[str]] | None:
    """Return the name and lines of the archive's data file, or None if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        name = [name for name in archive.namelist() if name[-4:] in (".dat", ".DAT")][0]
        return name, [line.decode() for line in archive.read(name).splitlines()]
    except (zipfile.BadZipFile, zlib.error, IndexError, UnicodeDecodeError):
        return None


def parse_records(lines: list[str], fields) -> list[tuple]:
    def parse_field(line, field):
        text = line[field.start - 1 : field.start - 1 + field.width].strip(" \t")
        if field.is_string:
            return text or None
        return (
            float(text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
            else None
        )

    return [
        tuple(parse_field(line, field) for field in fields)
        for line in lines
        if line.strip(" \t")
    ]


def build_design_matrix(df: pd.DataFrame, train_df: pd.DataFrame, spec) -> np.ndarray:
    columns = []
    for name in spec.numeric:
        if train_df[name].notna().any():
            median = train_df[name].median()
            imputed = train_df[name].fillna(median)
            columns.append(
                (df[name].fillna(median) - imputed.mean()) / (imputed.std(ddof=0) or 1)
            )
    for name in spec.categorical:
        for level in sorted(train_df[name].dropna().unique()):
            columns.append(df[name].fillna(train_df[name].mode().min()) == level)
    return np.column_stack(
        [*columns, *(df[name] for name in spec.passthrough), np.ones(len(df))]
    ).astype(float)


def fit_logistic_weights(train_df: pd.DataFrame, spec, label: str) -> np.ndarray:
    """Minimize the L2-regularized, class-balanced log loss and return the coefficients followed by the intercept."""
    x = build_design_matrix(train_df, train_df, spec)
    y = train_df[label].to_numpy()
    sample_weights = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    ridge = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    weights = np.zeros(x.shape[1])
    for _ in range(80):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (sample_weights * (p - y)) + ridge @ weights
        weights -= 0.5 * np.linalg.solve(
            (x.T * (sample_weights * p * (1 - p))) @ x + ridge, gradient
        )
    assert np.abs(gradient).max() < 1e-7
    return weights


def logistic_scores(
    df: pd.DataFrame, train_df: pd.DataFrame, spec, label: str
) -> np.ndarray:
    return 1 / (
        1
        + np.exp(
            -build_design_matrix(df, train_df, spec)
            @ fit_logistic_weights(train_df, spec, label)
        )
    )


def assign_folds(df: pd.DataFrame, label: str) -> pd.Series:
    folds = pd.Series(0, df.index)
    for _, class_df in df.sort_values("row_id").groupby(label):
        for fold, indices in enumerate(np.array_split(class_df.index.to_numpy(), 5), 1):
            folds.loc[indices] = fold
    return folds


def out_of_fold_scores(df: pd.DataFrame, spec, label: str) -> pd.Series:
    folds = assign_folds(df, label)
    scores = pd.Series(np.nan, df.index)
    for fold in folds.unique():
        scores[folds == fold] = logistic_scores(
            df[folds == fold], df[folds != fold], spec, label
        )
    return scores


def compute_metrics(label, score) -> dict[str, float]:
    label, score = np.asarray(label) == 1, np.asarray(score)
    score_diffs = score[label][:, None] - score[~label]
    return {
        "auc_roc": (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2,
        "pr_auc": np.mean(
            [label[score >= threshold].mean() for threshold in score[label]]
        ),
        "recall": (score[label] > 0.5).mean(),
        "precision": label[score > 0.5].mean() if (score > 0.5).any() else np.nan,
    }


def standardize(values) -> np.ndarray:
    values = np.asarray(values, dtype=float)
    return (values - values.mean(axis=0)) / np.where(
        values.std(axis=0) > 0, values.std(axis=0), np.inf
    )


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def run_lloyd_kmeans(
    points: np.ndarray, centers: np.ndarray, max_iter: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    labels = None
    for _ in range(max_iter):
        previous_labels, labels = labels, squared_distances(points, centers).argmin(
            axis=1
        )
        centers = np.array(
            [
                points[labels == n].mean(axis=0) if n in labels else old
                for n, old in enumerate(centers)
            ]
        )
        if np.array_equal(previous_labels, labels):
            break
    return labels, centers


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia across ten converged k-means runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(1), []
    for _ in range(10):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            min_sq_dists = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [
                    centers,
                    points[
                        rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())
                    ],
                ]
            )
        inertias.append(
            squared_distances(points, run_lloyd_kmeans(points, centers)[1])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    sizes = np.bincount(labels)
    scores = np.zeros(len(points))
    for i, (point, cluster) in enumerate(zip(points, labels, strict=True)):
        if sizes[cluster] > 1:
            distance_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
            within = distance_sums[cluster] / (sizes[cluster] - 1)
            between = min(
                distance_sums[other] / sizes[other]
                for other in np.flatnonzero(sizes)
                if other != cluster
            )
            scores[i] = (between - within) / max(within, between)
    return scores
