"""Reference implementations of the models, fitted on in-memory matrices."""

import numpy as np
import pandas as pd


def load_respondents(folder: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{folder}/health_survey.parquet").dropna()
    return (
        df[df.diabetes_binary.isin([0, 1])]
        .set_index("respondent_id")
        .sort_index()
        .astype(float)
    )


def add_intercept(x) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def predict_probability(x, weights) -> np.ndarray:
    return 1 / (1 + np.exp(-add_intercept(x) @ weights))


def logistic(x, y) -> np.ndarray:
    design = add_intercept(x)
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = predict_probability(x, weights)
        std = np.sqrt(p * (1 - p))
        weights = np.linalg.lstsq(
            design * std[:, None], std * (design @ weights) + (y - p) / std
        )[0]
    return weights


def fit_lda(x, y) -> np.ndarray:
    negative = np.asarray(x)[y == 0]
    positive = np.asarray(x)[y == 1]
    centred = np.vstack([negative - negative.mean(0), positive - positive.mean(0)])
    coefficients = np.linalg.solve(
        centred.T @ centred / (len(x) - 2), positive.mean(0) - negative.mean(0)
    )
    midpoint = (negative.mean(0) + positive.mean(0)) / 2
    return np.array(
        [np.log(len(positive) / len(negative)) - coefficients @ midpoint, *coefficients]
    )


def auc(y, scores) -> float:
    y, scores = np.asarray(y), np.asarray(scores)
    return (np.sign(scores[y == 1][:, None] - scores[y == 0]).mean() + 1) / 2


def ridge(x, y, penalty) -> np.ndarray:
    x_augmented = np.vstack([x, np.sqrt(penalty) * np.eye(x.shape[1])])
    return np.linalg.lstsq(x_augmented, np.pad(y, (0, x.shape[1])))[0]


def lasso(x, y, penalty) -> np.ndarray:
    step = len(x) / np.linalg.norm(x, 2) ** 2
    weights = np.zeros(x.shape[1])
    for _ in range(400):
        weights -= step * x.T @ (x @ weights - y) / len(x)
        weights -= np.clip(weights, -step * penalty, step * penalty)
    return weights


def principal_component_regression(x, y, n_components) -> np.ndarray:
    components = np.linalg.svd(x, full_matrices=False)[2][:n_components].T
    return components @ np.linalg.lstsq(x @ components, y)[0]


def partial_least_squares(x, y, n_components) -> np.ndarray:
    x_residual, directions = x.copy(), []
    for _ in range(n_components):
        directions.append(x_residual.T @ y / np.linalg.norm(x_residual.T @ y))
        scores = x_residual @ directions[-1]
        x_residual -= np.outer(scores, scores @ x_residual / (scores @ scores))
    basis = np.column_stack(directions)
    return basis @ np.linalg.lstsq(x @ basis, y)[0]


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Fit an exact soft-margin SVM using sequential minimal optimisation (SMO) on the signed dual coefficients."""
    signs = 2 * y - 1
    kernel = x @ x.T
    dual = np.zeros(len(y))
    lower, upper = cost * (y - 1), cost * y
    while True:
        gradient = signs - kernel @ dual
        i = np.where(dual < upper, gradient, -np.inf).argmax()
        j = np.where(dual > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            return dual @ x
        unclipped_step = (gradient[i] - gradient[j]) / np.square(x[i] - x[j]).sum()
        dual[[i, j]] += min(
            unclipped_step, upper[i] - dual[i], dual[j] - lower[j]
        ) * np.array([1, -1])
