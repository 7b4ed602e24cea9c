"""Brute-force NumPy and pandas reference implementations for logic that SQL cannot express."""

import numpy as np
import pandas as pd

from equirank.columns import FEATURES, LABEL


def design_matrix(df: pd.DataFrame, features: list[str] = FEATURES) -> np.ndarray:
    """Return an intercept column followed by the features, with missing values set to 0."""
    return np.column_stack([np.ones(len(df)), df[features].fillna(0.0)])


def labelled_rows(df: pd.DataFrame, split: str) -> pd.DataFrame:
    return df[(df["split"] == split) & df[LABEL].notna()]


def fit_ridge(
    df: pd.DataFrame, penalty: float, features: list[str] = FEATURES
) -> np.ndarray:
    """Fit the intercept and weights by least squares, appending one penalty row per weight."""
    penalty_rows = np.sqrt(penalty * len(df)) * np.eye(len(features) + 1)[1:]
    targets = np.concatenate([df[LABEL], np.zeros(len(features))])
    return np.linalg.lstsq(
        np.vstack([design_matrix(df, features), penalty_rows]), targets
    )[0]


def rmse(
    df: pd.DataFrame, coefficients: np.ndarray, features: list[str] = FEATURES
) -> float:
    return float(
        np.sqrt(np.mean((design_matrix(df, features) @ coefficients - df[LABEL]) ** 2))
    )


def max_linear_mse_reduction(df: pd.DataFrame) -> float:
    """Return the largest MSE reduction a linear model can achieve over predicting the mean."""
    return df[LABEL].var(ddof=0) - rmse(df, fit_ridge(df, 0.0)) ** 2


def log_loss(labels: np.ndarray, probabilities: np.ndarray) -> float:
    return float(-np.log(np.where(labels, probabilities, 1 - probabilities)).mean())


def lowest_log_loss(df: pd.DataFrame) -> float:
    """Return the log loss of unpenalised logistic regression (Newton's method with line search)."""
    inputs = design_matrix(df)
    labels = (df[LABEL] > 0).to_numpy()

    def compute_loss(logits: np.ndarray) -> float:
        return np.logaddexp(0, np.where(labels, -logits, logits)).mean()

    logits = np.zeros(len(df))
    for _ in range(40):
        probs = (1 + np.tanh(logits / 2)) / 2
        sqrt_weights = np.sqrt(np.maximum(probs * (1 - probs), 1e-12))
        step = (
            inputs
            @ np.linalg.lstsq(
                inputs * sqrt_weights[:, None], (labels - probs) / sqrt_weights
            )[0]
        )
        logits = min(
            (logits + step * step_size for step_size in (1, 0.5, 0.1, 0.01, 0)),
            key=compute_loss,
        )
    return float(compute_loss(logits))


def sort_by_score(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(
        ["score", "symbol"], ascending=[False, True], na_position="last"
    )


def curves_from_legs(daily_legs: pd.DataFrame, returns: dict) -> pd.DataFrame:
    """Compute one run's equity curves from its daily legs and returns keyed by (date, symbol)."""

    def compute_leg_returns(leg: str) -> pd.Series:
        holdings = zip(daily_legs["trade_date"], daily_legs[leg].str.split(","))
        means = [
            pd.Series([returns[day, symbol] for symbol in symbols]).mean()
            for day, symbols in holdings
        ]
        return pd.Series(means, dtype=float)

    longs = compute_leg_returns("long_symbols")
    shorts = compute_leg_returns("short_symbols")
    daily_returns = {
        "long_only": longs,
        "long_the_short": shorts,
        "long_short": longs - shorts,
    }
    return np.exp(pd.DataFrame(daily_returns).cumsum())
