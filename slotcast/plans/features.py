"""Feature matrix builders for the forecasting schemes.

Each builder takes train and test readings and returns its key columns, the features as floats with
-1 for missing values, ``demand`` and ``target``. Imputation is always fitted on all of train, so
matrices built from the same train set can share an ``imputer``. The schemes differ in the data used
for encodings and lags, and therefore in how much information leaks into validation rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.errors import DataCheckError
from slotcast.frames import to_select_exprs, add_codegen_barrier
from slotcast.functions.attributes import attribute_features
from slotcast.functions.clock import time_features
from slotcast.functions.numbers import to_log_target
from slotcast.operators.encoding import (
    coalesce_key_sets_sql,
    build_fold_encoding,
    compute_past_day_statistics,
    build_plain_encoding,
    build_smoothed_encoding,
)
from slotcast.operators.imputation import Imputer
from slotcast.operators.key_sets import ALL_KEY_SETS, OVERALL, PLAIN_KEY_SETS, KeySet
from slotcast.operators.key_statistics import KeyStatistics
from slotcast.operators.lags import (
    FALLBACK_KEY_SETS,
    REFERENCE_DAY,
    PreviousDayHistory,
    build_cell_fold_lags,
    build_row_day_lags,
    build_single_day_lags,
)
from slotcast.operators.lookups import RowExpansion, Enrichment, enrich
from slotcast.operators.readings import (
    filter_by_day,
    prepare_readings,
    union_with_origin,
)
from slotcast.operators.splits import (
    CELL_FOLDS,
    DAY_FOLDS,
    Holdout,
    cell_folds,
    day_folds,
    get_training_folds,
)
from slotcast.session import run_concurrently
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import materialize, create_scratch_folder

MISSING_VALUE = -1
# Fold number for test rows; its statistics are computed from all of train.
TEST_FOLD = 0

_TIME_FEATURES = (
    "hour",
    "minute",
    "slot",
    "sin_hour",
    "cos_hour",
    "sin_slot",
    "cos_slot",
)
_TIME_BAND_FEATURES = ("is_daytime", "is_morning_rush", "is_evening", "is_night")
_FINE_TIME_BAND_FEATURES = (
    "is_evening_rush",
    "is_peak_hour",
    "is_midday",
    "is_late_night",
)
_ROAD_FEATURES = ("road_type_enc", "lanes", "large_vehicles_flag", "landmarks_flag")
_ATTRIBUTE_FEATURES = (
    *_ROAD_FEATURES,
    "highway_x_landmark",
    "lanes_x_road",
    "weather_enc",
    "temperature",
)
_INTERACTION_FEATURES = ("weather_x_temp", "lanes_x_vehicles", "road_x_weather")
_MISSING_FLAGS = ("missing_temperature", "missing_weather", "missing_road_type")
PLAIN_ENCODINGS = (
    "geo_mean",
    "geo_std",
    *(f"{key.name}_mean" for key in PLAIN_KEY_SETS[1:]),
)
_SINGLE_DAY_FEATURES = (
    "lag_0",
    "lag_4",
    "lag_8",
    "roll_mean_4",
    "roll_mean_16",
    "roll_std_4",
    "lag_copy",
)
_LAG_FEATURES = (
    "lag_0",
    "lag_2",
    "lag_4",
    "lag_8",
    "lag_12",
    "lag_copy",
    "lag_diff_4",
    "lag_diff_8",
)
_ROLLING_MEANS = ("roll_mean_4", "roll_mean_8", "roll_mean_16")
_ROLLING_SPREADS = ("roll_std_4", "roll_max_8", "roll_min_8", "roll_range")

ROW_FEATURES = (
    *_TIME_FEATURES,
    *_TIME_BAND_FEATURES,
    *_FINE_TIME_BAND_FEATURES,
    *_ATTRIBUTE_FEATURES,
    *_INTERACTION_FEATURES,
    *_MISSING_FLAGS,
)
SMOOTHED_MEANS = tuple(f"{key.name}_mean" for key in ALL_KEY_SETS)
SMOOTHED_ENCODINGS = (*SMOOTHED_MEANS, "geo_std", "slot_std")
PREVIOUS_DAY_FEATURES = (*_LAG_FEATURES, *_ROLLING_MEANS, *_ROLLING_SPREADS)

BASELINE_FEATURES = (
    *_TIME_FEATURES,
    *_TIME_BAND_FEATURES,
    "day_no",
    *_ATTRIBUTE_FEATURES,
    *PLAIN_ENCODINGS,
    *_SINGLE_DAY_FEATURES,
)
DAY_FOLD_FEATURES = (
    _TIME_FEATURES
    + _TIME_BAND_FEATURES
    + _ATTRIBUTE_FEATURES
    + _MISSING_FLAGS
    + PLAIN_ENCODINGS
    + _SINGLE_DAY_FEATURES
)
TEMPORAL_FEATURES = (*ROW_FEATURES, *SMOOTHED_ENCODINGS, *PREVIOUS_DAY_FEATURES)
HISTORY_FEATURES = (*ROW_FEATURES, *PREVIOUS_DAY_FEATURES)

_IS_TRAIN_SQL = "origin = 'train'"


def to_feature_matrix(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Add the row-level features and select the matrix columns.

    Raises `DataCheckError` if a feature column is missing.
    """
    row_feature_exprs = to_select_exprs(time_features() | attribute_features())
    df = add_codegen_barrier(df).selectExpr("*", *row_feature_exprs)
    available_columns = set(df.columns)
    missing_features = [name for name in features if name not in available_columns]
    if missing_features:
        raise DataCheckError(
            f"the rows lack these features: {', '.join(missing_features)}"
        )
    feature_exprs = [
        f"float(coalesce({name}, {MISSING_VALUE})) AS {name}" for name in features
    ]
    if "demand" not in available_columns:
        return df.selectExpr(*keys, *feature_exprs)
    labelled_df = df.selectExpr(*keys, *feature_exprs, "demand")
    return labelled_df.withColumn("target", to_log_target(F.col("demand")))


def build_baseline_matrix(
    train: DataFrame,
    test: DataFrame | None = None,
    reference_day: int = REFERENCE_DAY,
    with_folds: bool = False,
    imputer: Imputer | None = None,
) -> DataFrame:
    """Build `BASELINE_FEATURES` keyed by ``origin`` and ``row_id``, with an optional cell ``fold_no``.

    All statistics are computed from all of train, so each train row's demand leaks into its own
    features. Validation scores on this matrix are optimistic.
    """

    def impute_and_encode() -> tuple[DataFrame, Enrichment]:
        assign_folds = cell_folds if with_folds else None
        imputed_df = _materialize_imputed_rows(
            train, test, imputer, Imputer.fixed_defaults, assign_folds
        )
        return imputed_df, build_plain_encoding(
            KeyStatistics.fit(imputed_df.filter(_IS_TRAIN_SQL), PLAIN_KEY_SETS)
        )

    (imputed_df, encoding), lags = run_concurrently(
        train.sparkSession,
        [
            impute_and_encode,
            lambda: build_single_day_lags(
                prepare_readings(filter_by_day(train, reference_day))
            ),
        ],
    )
    keys = ["origin", "row_id", *(["own_fold AS fold_no"] if with_folds else [])]
    return to_feature_matrix(
        enrich(imputed_df, encoding, lags), keys, BASELINE_FEATURES
    )


def build_cell_fold_matrix(
    train: DataFrame, test: DataFrame | None = None, imputer: Imputer | None = None
) -> DataFrame:
    """Build `BASELINE_FEATURES` keyed by ``fold_no``, ``row_id`` and ``usage`` for five cell folds.

    Each fold's encodings and latest-day lags are fitted without its held-out cells.
    """
    imputed_df = _materialize_imputed_rows(
        train, test, imputer, Imputer.fixed_defaults, cell_folds
    )
    train_folds_df = imputed_df.filter(_IS_TRAIN_SQL)
    encoding, (lags, lag_days) = run_concurrently(
        train.sparkSession,
        [
            lambda: build_fold_encoding(
                train_folds_df, CELL_FOLDS, TEST_FOLD, whole_cells=True
            ),
            lambda: _build_latest_day_lags(train_folds_df, CELL_FOLDS),
        ],
    )
    enriched_df = enrich(
        imputed_df, encoding, lags, copies=_build_fold_expansion(CELL_FOLDS, lag_days)
    )
    return to_feature_matrix(
        enriched_df, ["fold_no", "row_id", "usage"], BASELINE_FEATURES
    )


def build_day_fold_matrix(
    train: DataFrame,
    test: DataFrame | None = None,
    reference_day: int = REFERENCE_DAY,
    imputer: Imputer | None = None,
) -> DataFrame:
    """Build `DAY_FOLD_FEATURES` keyed by ``fold_no``, ``row_id`` and ``usage`` for two day folds.

    Each fold's encodings are fitted without its held-out days. Lags use all of train.
    """

    def impute_and_encode() -> tuple[DataFrame, Enrichment]:
        imputed_df = _materialize_imputed_rows(
            train, test, imputer, Imputer.fixed_defaults, day_folds
        )
        return imputed_df, build_fold_encoding(
            imputed_df.filter(_IS_TRAIN_SQL), DAY_FOLDS, TEST_FOLD
        )

    (imputed_df, encoding), lags = run_concurrently(
        train.sparkSession,
        [
            impute_and_encode,
            lambda: build_row_day_lags(prepare_readings(train), reference_day),
        ],
    )
    enriched_df = enrich(
        imputed_df, encoding, lags, copies=_build_fold_expansion(DAY_FOLDS)
    )
    return to_feature_matrix(
        enriched_df, ["fold_no", "row_id", "usage"], DAY_FOLD_FEATURES
    )


def build_temporal_matrix(
    train: DataFrame,
    test: DataFrame | None,
    holdout: Holdout,
    imputer: Imputer | None = None,
) -> DataFrame:
    """Build `TEMPORAL_FEATURES` keyed by ``usage`` and ``row_id``.

    'fit' and 'valid' are train's history and last day, both encoded from history. 'refit' and
    'test' are all of train and test, both encoded from all of train. Training rows ('fit' and
    'refit') use leave-one-out encodings that exclude their own demand.
    """

    def impute_and_encode() -> tuple[DataFrame, Enrichment]:
        imputed_df = _materialize_imputed_rows(
            train, test, imputer, Imputer.global_defaults
        )
        statistics = KeyStatistics.pooled(
            imputed_df.filter(_IS_TRAIN_SQL).withColumn(
                "is_history", holdout.is_history()
            ),
            (*ALL_KEY_SETS, OVERALL),
            part="is_history",
            scope="from_history",
            serves=F.expr("if(is_history, array(true, false), array(false))"),
        )
        return imputed_df, build_smoothed_encoding(
            statistics, leave_out_where="usage IN ('fit', 'refit')"
        )

    (imputed_df, encoding), history = run_concurrently(
        train.sparkSession,
        [
            impute_and_encode,
            lambda: PreviousDayHistory.fit(prepare_readings(train)).lags_and_rolling(),
        ],
    )
    from_history = F.col("usage").isin("fit", "valid")
    expansion = RowExpansion(
        lambda df: _expand_by_usage(df, holdout).withColumn(
            "from_history", from_history
        ),
        {"from_history": (True, False)},
    )
    enriched_df = enrich(imputed_df, encoding, history, copies=expansion)
    return to_feature_matrix(enriched_df, ["usage", "row_id"], TEMPORAL_FEATURES)


def build_point_in_time_matrix(
    train: DataFrame,
    test: DataFrame | None,
    holdout: Holdout,
    imputer: Imputer | None = None,
) -> DataFrame:
    """Like `build_temporal_matrix`, but compute each row's encodings and lags from earlier days only.

    Within a key, a leave-one-out mean decreases slightly as the row's own demand increases. Tree
    models exploit this target leakage and then fail on unseen rows. Using only earlier days
    avoids the leak.
    """
    expanded_df = _expand_by_usage(
        build_point_in_time_rows(train, test, imputer), holdout
    )
    return to_feature_matrix(expanded_df, ["usage", "row_id"], TEMPORAL_FEATURES)


def build_point_in_time_rows(
    train: DataFrame, test: DataFrame | None, imputer: Imputer | None = None
) -> DataFrame:
    """Impute train and test rows, then apply `with_past_demand_features` for all key sets."""
    return with_past_demand_features(
        _materialize_imputed_rows(train, test, imputer, Imputer.global_defaults),
        ALL_KEY_SETS,
    )


def with_past_demand_features(df: DataFrame, key_sets: Sequence[KeySet]) -> DataFrame:
    """Add encodings, lags and rolling statistics computed from labelled rows of earlier days.

    Missing lags also fall back to means of earlier days, so no row depends on demand from the same
    or a later day.
    """
    statistics, history = run_concurrently(
        df.sparkSession,
        [
            lambda: compute_past_day_statistics(df, (*key_sets, OVERALL)),
            lambda: PreviousDayHistory.fit(
                df.filter("demand IS NOT NULL"), fallbacks=False
            ),
        ],
    )
    lags = history.lags_and_rolling(fallback=coalesce_key_sets_sql(FALLBACK_KEY_SETS))
    return enrich(df, build_smoothed_encoding(statistics), lags)


@dataclass(frozen=True)
class HistoryFeatures:
    """A stored imputer and previous-day history for computing `HISTORY_FEATURES` on any reading."""

    folder: Folder

    @classmethod
    def fit(cls, train: DataFrame, folder: Folder | None = None) -> HistoryFeatures:
        folder = folder or create_scratch_folder(train.sparkSession, "history_features")
        train = prepare_readings(train)
        run_concurrently(
            train.sparkSession,
            [
                lambda: Imputer.fit(train, folder / "fills"),
                lambda: PreviousDayHistory.fit(train, folder / "previous_day"),
            ],
        )
        return cls(folder)

    def matrix(
        self, readings: DataFrame, exact_features: Sequence[str] = ()
    ) -> DataFrame:
        """Build the feature matrix for ``readings``, keyed by ``row_id`` and ``day_no``.

        Each of ``exact_features`` is also returned as ``exact_<name>``, at full precision and with
        nulls preserved.
        """
        enriched_df = enrich(
            prepare_readings(readings),
            Imputer(self.folder / "fills").global_defaults(),
            PreviousDayHistory(self.folder / "previous_day").lags_and_rolling(),
        )
        passthrough_exprs = [
            "row_id",
            "day_no",
            *(f"{name} AS exact_{name}" for name in exact_features),
        ]
        return to_feature_matrix(enriched_df, passthrough_exprs, HISTORY_FEATURES)


def _materialize_imputed_rows(
    train: DataFrame,
    test: DataFrame | None,
    imputer: Imputer | None,
    build_imputation: Callable[[Imputer], Enrichment],
    assign_folds: Callable[[DataFrame, str], Enrichment] | None = None,
) -> DataFrame:
    """Impute train and test, optionally add ``own_fold``, and materialize for downstream reuse."""
    fit_tasks = [
        lambda: build_imputation(imputer or Imputer.fit(prepare_readings(train)))
    ]
    if assign_folds:
        fit_tasks.append(lambda: assign_folds(train, "own_fold"))
    readings = prepare_readings(union_with_origin(train, test))
    imputed_df = enrich(readings, *run_concurrently(train.sparkSession, fit_tasks))
    return materialize(imputed_df.drop("time_text", "temperature_from"), "filled")


def _expand_by_usage(df: DataFrame, holdout: Holdout) -> DataFrame:
    """Emit each train row as 'fit' or 'valid' and again as 'refit', and each test row once."""
    usages = F.when(F.expr(_IS_TRAIN_SQL), F.array(holdout.usage(), F.lit("refit")))
    return df.withColumn("usage", F.explode(usages.otherwise(F.lit(["test"]))))


def _expand_by_fold(df: DataFrame, n_folds: int) -> DataFrame:
    """Emit each train row once per fold, as 'fit' or 'valid', and each test row once."""
    folds = F.expr(f"if({_IS_TRAIN_SQL}, sequence(1, {n_folds}), array({TEST_FOLD}))")
    usage = F.expr(
        f"if({_IS_TRAIN_SQL}, if(own_fold = fold_no, 'valid', 'fit'), 'test')"
    )
    return df.withColumn("fold_no", F.explode(folds)).withColumn("usage", usage)


def _build_fold_expansion(
    n_folds: int, extra_keys: Mapping[str, Sequence[str]] | None = None
) -> RowExpansion:
    keys = {"fold_no": range(TEST_FOLD, n_folds + 1), **(extra_keys or {})}
    return RowExpansion(lambda df: _expand_by_fold(df, n_folds), keys)


def _build_latest_day_lags(
    train_folds_df: DataFrame, n_folds: int
) -> tuple[Enrichment, dict[str, list[str]]]:
    """Return lags from each fold's latest training day, and that day as a `RowExpansion` key."""
    training_fold = F.explode(get_training_folds("own_fold", n_folds, TEST_FOLD))
    fold_days_df = (
        train_folds_df.select("own_fold", "day_no")
        .distinct()
        .withColumn("fold_no", training_fold)
    )
    latest_day_by_fold = dict(fold_days_df.groupBy("fold_no").max("day_no").collect())
    latest_days = [
        latest_day_by_fold.get(fold) for fold in range(TEST_FOLD, n_folds + 1)
    ]
    day_literals = ["bigint(NULL)" if day is None else f"{day}L" for day in latest_days]
    lag_day_sql = f"array({', '.join(day_literals)})[fold_no]"
    latest_days_df = train_folds_df.filter(
        F.col("day_no").isin(set(latest_day_by_fold.values()))
    )
    fold_training_df = latest_days_df.withColumn("fold_no", training_fold).filter(
        f"day_no = {lag_day_sql}"
    )
    return build_cell_fold_lags(latest_days_df, fold_training_df, lag_day_sql), {
        lag_day_sql: sorted(set(day_literals))
    }
