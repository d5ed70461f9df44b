"""Cross-validated grid search for any model."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import batched, product
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.sql import DataFrame

from atalaya.session import run_concurrently

# Called as `scorer(train_df, validation_df, **params)` to fit and evaluate a model. Higher is better.
Scorer = Callable[..., float | Sequence[float]]


class JointScorer(NamedTuple):
    """A scorer that fits all models in shared passes over the data.

    `score_all` takes the DataFrame, all parameter combinations and the number of folds, and returns
    scores ordered by combination, then by fold.
    """

    score_all: Callable[..., Sequence]


class Trial(NamedTuple):
    """A hyperparameter combination with the mean and standard deviation of its score across folds."""

    settings: dict
    cv_mean: float
    cv_sd: float


def grid_search(
    df: DataFrame,
    scorer: Scorer | JointScorer,
    grid: Mapping[str, Sequence],
    n_folds: int,
    staged: Sequence[str] = (),
    **fixed_params,
) -> list[Trial]:
    """Cross-validate every combination in `grid`, plus `fixed_params`, on the folds in the `fold_no` column.

    All values of the `staged` parameters, such as the number of boosting rounds, share one fit: `scorer`
    receives them together and returns a score per combination, with the last parameter varying fastest.
    """
    fit_grid = {
        name: [values] if name in staged else values for name, values in grid.items()
    }
    combinations = [
        dict(zip(grid, values, strict=True)) for values in product(*fit_grid.values())
    ]
    if isinstance(scorer, JointScorer):
        results = scorer.score_all(df, combinations, n_folds, **fixed_params)
    else:
        folds = [
            (df.where(f"fold_no != {fold_no}"), df.where(f"fold_no = {fold_no}"))
            for fold_no in range(n_folds)
        ]
        fit_tasks = (
            partial(scorer, *fold, **params, **fixed_params)
            for params in combinations
            for fold in folds
        )
        results = run_concurrently(df.sparkSession, *fit_tasks)
    stages = [
        dict(zip(staged, values, strict=True))
        for values in product(*(grid[name] for name in staged))
    ]
    trials = []
    for params, scores in zip(combinations, batched(results, n_folds), strict=True):
        stage_scores = zip(stages, zip(*scores) if staged else [scores], strict=True)
        trials += [
            Trial(params | stage, fmean(cv_scores), pstdev(cv_scores))
            for stage, cv_scores in stage_scores
        ]
    return trials


def select_near_best_trials(trials: Sequence[Trial]) -> list[Trial]:
    """Return trials whose mean score is within one standard deviation of the best. Prefer the simplest of these."""
    best = max(trials, key=lambda trial: trial.cv_mean)
    return [trial for trial in trials if trial.cv_mean >= best.cv_mean - best.cv_sd]
