"""Parsing and validation of users' training and backtest requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equirank.functions.text import concat_matching_names, to_number
from equirank.models.hyperparameters import ALGORITHMS, DEFAULT_PENALTY, FOREST_DEFAULTS
from equirank.operators.ordering import with_position
from equirank.operators.universes import parse_tickers
from equirank.settings import BACKTEST_START, RANDOM_RUNS, REQUEST_LEG_SIZE

_HYPERPARAMETERS = sorted(set().union(*ALGORITHMS.values()))


def _get_backtest_setting(name: str, default) -> Column:
    return F.coalesce(F.col("backtest_config")[name], F.lit(default))


def backtest_settings(requests: DataFrame) -> DataFrame:
    """Return the `start` date, leg size `k` and random run count of each request with `k >= 1`."""
    n_runs = F.when(
        _get_backtest_setting("random_backtest", False),
        _get_backtest_setting("n_simulations", RANDOM_RUNS),
    )
    return requests.select(
        "model_id",
        "universe",
        _get_backtest_setting("backtest_period", BACKTEST_START).alias("start"),
        _get_backtest_setting("number_of_stocks", REQUEST_LEG_SIZE).alias("k"),
        n_runs.otherwise(0).alias("n_runs"),
    ).filter(F.col("k") >= 1)


def with_validation_errors(requests: DataFrame, universe_lines: DataFrame) -> DataFrame:
    """Add the requested `algorithm` and `problems`, the validation errors (empty if valid)."""
    known_universes = (
        parse_tickers(universe_lines)
        .select("universe", F.lit(True).alias("known"))
        .distinct()
    )
    config = F.col("backtest_config")
    errors = concat_matching_names(
        {
            "missing_cutoff": F.isnull("train_period") | F.isnull("validation_period"),
            "cutoff_order": F.col("train_period") > F.col("validation_period"),
            "unknown_universe": F.isnull("known"),
            "bad_leg_size": config["number_of_stocks"] < 1,
            "bad_run_count": config["random_backtest"] & (config["n_simulations"] < 1),
        }
    )
    algorithm = F.substring_index(F.substring_index("image", "/", -1), ":", 1)
    return requests.join(known_universes, "universe", "left").select(
        *requests.columns, errors.alias("problems"), algorithm.alias("algorithm")
    )


def with_model_names(validated: DataFrame) -> DataFrame:
    """Add `model_name`: user, universe, algorithm and a zero-based sequence number per prefix."""
    prefix_cols = ["user_id", "universe", "algorithm"]
    numbered = with_position(
        validated, prefix_cols, ["requested_at", "model_id"], "serial"
    )
    has_name_parts = F.isnotnull("universe") & F.isnotnull("algorithm")
    name = F.when(
        has_name_parts, F.concat_ws("-", *prefix_cols, F.col("serial").cast("string"))
    )
    return numbered.select(*validated.columns, name.alias("model_name"))


def _parse_hyperparameters() -> Column:
    """Parse the known top-level keys as strings; return null unless the input is one JSON object.

    `from_json` ignores trailing content after a complete value. To detect it, the input is wrapped
    in an array, followed by a sentinel that the input cannot contain (its own hash). The result is
    accepted only if the sentinel is parsed as the second element.
    """
    sentinel = F.sha2("hyperparameters", 256)
    items = F.from_json(
        F.format_string('[%s, {"l2": "%s"}]', "hyperparameters", sentinel),
        f"array<struct<{', '.join(f'{name}: string' for name in _HYPERPARAMETERS)}>>",
        {"allowSingleQuotes": "false"},
    )
    return F.when(F.get(items, 1)["l2"] == sentinel, F.get(items, 0))


def _validate_hyperparameters(parsed_params: Column) -> dict[str, Column]:
    """Return a typed column per hyperparameter, with invalid numeric values set to null.

    Numeric values must be positive, and forest hyperparameters must also be integers.
    """
    valid_params = {"predictor_type": parsed_params["predictor_type"]}
    for name in ["l2", *FOREST_DEFAULTS]:
        number = to_number(parsed_params[name])
        typed = number if name == "l2" else number.try_cast("int")
        valid_params[name] = F.when((typed > 0) & (typed == number), typed)
    return valid_params


def _ignored_hyperparameters(valid_params: dict[str, Column]) -> Column:
    used_keys = [
        F.when((F.col("algorithm") == algorithm) & valid_params[name].isNotNull(), name)
        for algorithm, names in ALGORITHMS.items()
        for name in names
    ]
    ignored_keys = F.sort_array(
        F.array_except(F.json_object_keys("hyperparameters"), F.array(*used_keys))
    )
    return (
        F.when(F.isnull("hyperparameters"), "")
        .when(F.isnull("chosen"), "*")
        .otherwise(F.concat_ws(",", ignored_keys))
    )


def build_training_configs(
    validated: DataFrame,
    algorithms: list[str],
    predictor_types: list[str] | None = None,
) -> DataFrame:
    """Return each request's typed training config, with any rejection reason in `refusal`.

    Only the given `algorithms` are accepted. If `predictor_types` is given, only those types are
    accepted; otherwise every request trains a regressor. Missing or invalid hyperparameters fall
    back to their defaults. `ignored_hyperparameters` lists the supplied keys that had no effect,
    or is `*` for malformed JSON.
    """
    valid_params = _validate_hyperparameters(F.col("chosen"))
    predictor = F.lit("regressor")
    if predictor_types:
        predictor = F.coalesce(valid_params["predictor_type"], predictor)
    rejection_reason = (
        F.when(F.col("problems") != "", F.col("problems"))
        .when(~F.coalesce("algorithm", F.lit("")).isin(algorithms), "other_algorithm")
        .when(~predictor.isin(predictor_types or ["regressor"]), "other_predictor_type")
    )

    def resolve_param(algorithm: str, name: str, default: float) -> Column:
        return F.when(
            F.col("algorithm") == algorithm,
            F.coalesce(valid_params[name], F.lit(default)),
        )

    return validated.withColumn("chosen", _parse_hyperparameters()).select(
        "model_id",
        "universe",
        "algorithm",
        "train_period",
        "validation_period",
        (predictor == "binary_classifier").alias("is_classifier"),
        resolve_param("linear", "l2", DEFAULT_PENALTY).alias("penalty"),
        *[
            resolve_param("trees", name, default).alias(name)
            for name, default in FOREST_DEFAULTS.items()
        ],
        _ignored_hyperparameters(valid_params).alias("ignored_hyperparameters"),
        rejection_reason.alias("refusal"),
    )
