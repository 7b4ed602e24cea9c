"""Jobs for feature analysis and linear model tuning and evaluation.

Each study aggregates the prepared rows once and reuses the result across fits; see `models.moments`.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equirank.columns import (
    ABSOLUTE_CHANGES,
    FEATURES,
    LABEL,
    RELATIVE_CHANGES,
    SPLITS,
    TRAILING_SUMS,
)
from equirank.models.correlations import pairwise_correlations
from equirank.models.hyperparameters import DEFAULT_PENALTY
from equirank.models.linear import (
    LinearModel,
    fit_lasso,
    fit_ridge,
    joined_prediction,
    with_weight_columns,
)
from equirank.models.moments import (
    Moments,
    filter_labelled,
    compute_moments_by_group,
    compute_moments,
)
from equirank.models.registry import save_model
from equirank.plans import inputs
from equirank.settings import TRAIN_END, UNIVERSE, VALIDATION_END, Cutoffs, DateLike
from equirank.sources.local_rows import create_local_dataframe
from equirank.sources.workspace import output_folder

__all__ = [
    "feature_correlations",
    "feature_principal_components",
    "sparse_feature_selection",
    "tune_on_validation",
    "feature_ablation",
    "walk_forward_scores",
]

FEATURE_FAMILIES = {
    "symbol_idx": ["symbol_idx"],
    "cv": ["cv"],
    "sums": TRAILING_SUMS,
    "abs": ABSOLUTE_CHANGES,
    "rel": RELATIVE_CHANGES,
}


def _load_training_rows(
    spark: SparkSession, data_dir: str, universe: str, end: DateLike
) -> DataFrame:
    return inputs.load_scaled_features(
        spark, data_dir, universe, Cutoffs.of(end, end), ["train"]
    )


def _rmse(model: LinearModel, moments: Moments | None) -> float | None:
    return moments.rmse(model.weights, model.intercept) if moments else None


def feature_correlations(
    spark: SparkSession,
    data_dir: str,
    universe: str = UNIVERSE,
    train_end: DateLike = TRAIN_END,
) -> DataFrame:
    """Correlate the training label and features pairwise to find useful and redundant features."""
    train_df = _load_training_rows(spark, data_dir, universe, train_end)
    return pairwise_correlations(train_df, [LABEL, *FEATURES])


def feature_principal_components(
    spark: SparkSession,
    data_dir: str,
    n_components: int = 5,
    universe: str = UNIVERSE,
    train_end: DateLike = TRAIN_END,
) -> DataFrame:
    """Run PCA on the collinear training features and return the top components' loadings."""
    moments = compute_moments(_load_training_rows(spark, data_dir, universe, train_end))
    schema = """
        component int, feature string, loading double, eigenvalue double, variance_share double
    """
    if (
        moments is None
        or moments.n_rows < 2
        or moments.covariance[:-1, :-1].trace() <= 0
    ):
        return create_local_dataframe(spark, [], schema)
    covariance = moments.covariance[:-1, :-1] * moments.n_rows / (moments.n_rows - 1)
    eigvals, eigvecs = np.linalg.eigh(covariance)
    rows = []
    for component, eigval, eigvec in zip(
        range(1, n_components + 1), eigvals[::-1], eigvecs.T[::-1]
    ):
        # Eigenvector signs are arbitrary; make the largest-magnitude loading positive for determinism.
        loadings = eigvec * np.sign(eigvec[np.abs(eigvec).argmax()])
        variance_share = eigval / covariance.trace()
        rows += [
            (component, name, loading, eigval, variance_share)
            for name, loading in zip(FEATURES, loadings)
        ]
    return create_local_dataframe(spark, rows, schema)


def sparse_feature_selection(
    spark: SparkSession,
    data_dir: str,
    penalty_percents: Sequence[int] = (50, 10, 2),
    universe: str = UNIVERSE,
    train_end: DateLike = TRAIN_END,
) -> DataFrame:
    """Select predictive features by fitting lasso models with decreasing penalties.

    A penalty of 100 percent would shrink every weight to zero. `gain` is the reduction in the
    penalised objective compared with a baseline that predicts the mean.
    """
    moments = compute_moments(
        filter_labelled(_load_training_rows(spark, data_dir, universe, train_end))
    )
    rows = []
    for percent in penalty_percents if moments else []:
        penalty = percent / 100 * np.abs(moments.covariance[:-1, -1]).max()
        model = fit_lasso(moments, penalty)
        objective = model.train_rmse**2 / 2 + penalty * np.abs(model.weights).sum()
        gain = moments.covariance[-1, -1] / 2 - objective
        n_selected = np.count_nonzero(model.weights)
        rows += [(percent, *term, penalty, gain, n_selected) for term in model.terms()]
    schema = """
        penalty_percent int, term string, weight double, penalty double, gain double, n_selected int
    """
    return create_local_dataframe(spark, rows, schema)


def tune_on_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_id: str = "tuned-model",
    penalties: Sequence[float] = (0.0001, 0.001, 0.01, 0.1, 1.0),
    universe: str = UNIVERSE,
    train_end: DateLike = TRAIN_END,
    validation_end: DateLike = VALIDATION_END,
) -> DataFrame:
    """Tune the ridge penalty on the validation split, register the best model and report all RMSEs.

    On a tie or an empty validation split, the larger penalty is selected.
    """
    scaled_df = inputs.load_scaled_features(
        spark, data_dir, universe, Cutoffs.of(train_end, validation_end)
    )
    split_moments = compute_moments_by_group(filter_labelled(scaled_df), F.col("split"))
    schema = """
        candidate int, penalty double, train_rmse double, validation_rmse double,
        test_rmse double, chosen boolean
    """
    if "train" not in split_moments:
        return create_local_dataframe(spark, [], schema)
    models = [
        fit_ridge(split_moments["train"], float(penalty)) for penalty in penalties
    ]

    def selection_key(model: LinearModel) -> tuple[float, float]:
        return (
            round(_rmse(model, split_moments.get("validation")) or 0.0, 9),
            -model.penalty,
        )

    best_model = min(models, key=selection_key)
    folder = output_folder(spark, output_dir, "tune_on_validation")
    save_model(spark, best_model, f"{folder}/models", model_id)
    report = [
        (
            candidate,
            model.penalty,
            *[_rmse(model, split_moments.get(s)) for s in SPLITS],
            model is best_model,
        )
        for candidate, model in enumerate(models, start=1)
    ]
    return create_local_dataframe(spark, report, schema)


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    penalty: float = DEFAULT_PENALTY,
    universe: str = UNIVERSE,
    train_end: DateLike = TRAIN_END,
    validation_end: DateLike = VALIDATION_END,
) -> DataFrame:
    """Measure each feature family's contribution by refitting the regressor without it."""
    cutoffs = Cutoffs.of(train_end, validation_end)
    scaled_df = inputs.load_scaled_features(
        spark, data_dir, universe, cutoffs, ["train", "validation"]
    )
    split_moments = compute_moments_by_group(filter_labelled(scaled_df), F.col("split"))
    families = {"none": [], **FEATURE_FAMILIES} if "train" in split_moments else {}
    report = []
    for family, excluded_cols in families.items():
        feature_cols = [name for name in FEATURES if name not in excluded_cols]
        model = fit_ridge(split_moments["train"], penalty, feature_cols)
        report.append(
            (
                family,
                len(feature_cols),
                model.train_rmse,
                _rmse(model, split_moments.get("validation")),
            )
        )
    schema = (
        "left_out string, n_features int, train_rmse double, validation_rmse double"
    )
    return create_local_dataframe(spark, report, schema)


def walk_forward_scores(
    spark: SparkSession,
    data_dir: str,
    first_year: int = TRAIN_END.year,
    penalty: float = DEFAULT_PENALTY,
    universe: str = UNIVERSE,
) -> DataFrame:
    """Score each year with a model fitted on all prior years, producing one continuous series."""
    scaled_df = inputs.load_scaled_features(spark, data_dir, universe, Cutoffs())
    scaled_df = scaled_df.withColumn("year", F.year("trade_date"))
    yearly_moments = compute_moments_by_group(filter_labelled(scaled_df), F.col("year"))
    last_year = scaled_df.agg(F.max("year")).first()[0] or first_year
    cumulative_moments = dict(
        zip(
            sorted(yearly_moments),
            accumulate(yearly_moments[year] for year in sorted(yearly_moments)),
        )
    )
    fits = []
    for year in range(first_year, last_year + 1):
        if prior_years := [y for y in cumulative_moments if y < year]:
            model = fit_ridge(cumulative_moments[max(prior_years)], penalty)
            fits.append((year, model.n_train, model.intercept, model.weights))
    schema = "year int, n_train bigint, intercept double, weights array<double>"
    return (
        scaled_df.filter(F.col("year") >= first_year)
        .join(
            with_weight_columns(create_local_dataframe(spark, fits, schema)),
            "year",
            "left",
        )
        .select(
            "trade_date", "symbol", LABEL, "n_train", joined_prediction().alias("score")
        )
        .fillna(0, ["n_train"])
    )
