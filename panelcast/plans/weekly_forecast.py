"""Forecast each beat's next weekly count with random forests, and evaluate forecast accuracy."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.functions.metrics import mape, mse
from panelcast.models.trees import TreeEnsemble, load_model, predict
from panelcast.operators.panel import lag_names
from panelcast.operators.projection import drop_null_rows
from panelcast.plans.incidents import (
    CELL_KEYS,
    CELL_INPUT_COLUMNS,
    REQUEST_INPUT_COLUMNS,
)
from panelcast.plans.weekly_features import (
    CATEGORIES,
    HISTORY_FEATURES,
    LAGS,
    LAST_TRAINING_YEAR,
    NUMERIC_FEATURES,
    build_forecast_features,
    build_lagged_counts,
    weekly_forecast_features,
    with_holdout_side,
)
from panelcast.session import map_concurrently
from panelcast.sources.readers import create_local_dataframe, read_table
from panelcast.sources.schemas import INCIDENTS, SERVICE_REQUESTS
from panelcast.sources.workspace import checkpoint, new_temp_path
from panelcast.sources.writers import write_report, write_table

WEEKLY_FOREST = TreeEnsemble("next_count", NUMERIC_FEATURES, CATEGORIES)

# Models that predict beyond their training years omit the year feature, as it would always be an unseen category.
FORWARD_FOREST = replace(WEEKLY_FOREST, categories=("beat", "week"))
HISTORY_FOREST = replace(FORWARD_FOREST, numbers=HISTORY_FEATURES)

ABLATIONS = {
    "full": FORWARD_FOREST,
    "no_requests": HISTORY_FOREST,
    "no_history": replace(FORWARD_FOREST, numbers=("complaint_cnt",)),
    "no_categories": replace(FORWARD_FOREST, categories=()),
}

# Filter predicates for the holdout evaluation, which fits a separate forest per segment.
SEGMENTS = {"all": "true", "violent": "violent = 1"}

BACKTEST_YEARS = range(2014, 2019)


def evaluate_segments(
    features: DataFrame, forest: TreeEnsemble = WEEKLY_FOREST
) -> DataFrame:
    """Fit and evaluate a forest for each of the ``SEGMENTS`` on a random 75/25 train/test split."""
    spark, features = features.sparkSession, checkpoint(with_holdout_side(features))

    def evaluate(segment: str) -> dict:
        segment_rows = features.filter(SEGMENTS[segment])
        metrics = forest.trial(
            segment_rows.filter("side = 'train'"), segment_rows.filter("side = 'test'")
        )
        return {
            "segment": segment,
            "total_rows": metrics["train_rows"] + metrics["test_rows"],
            **metrics,
        }

    schema = "segment string, total_rows bigint, test_rows bigint, mse double, baseline_mse double"
    return create_local_dataframe(
        spark, map_concurrently(spark, evaluate, SEGMENTS), schema
    )


def evaluate_naive_baselines(features: DataFrame) -> DataFrame:
    """Compute MSE and MAPE for two baselines: this week's count (``last_count``) and the lag mean (``lag_mean``)."""
    row_segment = F.when(F.col("violent") == 1, "violent").otherwise("non_violent")
    forecasts = {
        "last_count": F.col("incident_cnt"),
        "lag_mean": sum(map(F.col, lag_names(LAGS))) / LAGS,
    }
    metrics = (
        features.withColumns(forecasts)
        .withColumn("segment", F.explode(F.array(F.lit("all"), row_segment)))
        .unpivot(["segment", "next_count"], list(forecasts), "predictor", "forecast")
        .groupBy("segment", "predictor")
        .agg(
            F.count("*").alias("row_cnt"),
            mse("next_count", "forecast").alias("mse"),
            mape("next_count", "forecast").alias("mape"),
        )
    )
    grid_rows = [
        {"segment": s, "predictor": p}
        for s in ("all", "violent", "non_violent")
        for p in forecasts
    ]
    key_grid = create_local_dataframe(
        features.sparkSession, grid_rows, "segment string, predictor string"
    )
    return key_grid.join(metrics, ["segment", "predictor"], "left").fillna(
        {"row_cnt": 0}
    )


def backtest_years(
    features: DataFrame,
    years: range = BACKTEST_YEARS,
    forest: TreeEnsemble = FORWARD_FOREST,
) -> DataFrame:
    """Run an expanding-window backtest, predicting each of ``years`` with a forest trained only on earlier years."""
    features = checkpoint(features.filter(F.col("year") <= max(years)))

    def predict_year(year: int) -> DataFrame:
        scored = forest.fit(features.filter(F.col("year") < year)).score(
            features.filter(F.col("year") == year)
        )
        return scored.select(*CELL_KEYS, "next_count", "baseline", "prediction")

    return reduce(
        DataFrame.unionByName,
        map_concurrently(features.sparkSession, predict_year, years),
    )


def run_feature_ablation(
    features: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Compute the out-of-time MSE for each of the ``ABLATIONS``, and its ratio to the full model's MSE."""
    spark, features = features.sparkSession, checkpoint(features)
    is_training_year = F.col("year") <= last_training_year

    def evaluate(forest: TreeEnsemble) -> dict:
        return forest.trial(
            features.filter(is_training_year), features.filter(~is_training_year)
        )

    variant_metrics = dict(
        zip(ABLATIONS, map_concurrently(spark, evaluate, ABLATIONS.values()))
    )
    schema = "variant string, train_rows bigint, test_rows bigint, baseline_mse double, mse double"
    results = create_local_dataframe(
        spark,
        ({"variant": name, **metrics} for name, metrics in variant_metrics.items()),
        schema,
    )
    return results.withColumn(
        "mse_ratio", F.try_divide("mse", F.lit(variant_metrics["full"]["mse"]))
    )


@job
def evaluate_weekly_forecast(
    spark: SparkSession,
    incidents_path: str,
    requests_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Fit and evaluate the weekly forecast on all incidents and on violent ones, and write both MSEs as a text report."""
    incidents = read_table(
        spark, incidents_path, INCIDENTS, input_format, CELL_INPUT_COLUMNS
    )
    requests = read_table(
        spark, requests_path, SERVICE_REQUESTS, input_format, REQUEST_INPUT_COLUMNS
    )
    metrics = evaluate_segments(build_forecast_features(incidents, requests))
    line_template = "Mean squared error for %s incidents: %s on %d test rows (the training mean scores %s)"
    model_mse, baseline_mse = (
        F.coalesce(F.col(name).cast("string"), F.lit("undefined"))
        for name in ("mse", "baseline_mse")
    )
    line = F.format_string(
        line_template, "segment", model_mse, "test_rows", baseline_mse
    )
    write_report(
        metrics.withColumn("line", line), f"{output_path}/forecast_errors", ["segment"]
    )
    return metrics


@job
def forecast_next_week(
    spark: SparkSession,
    incidents_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Train on all weekly history, save the ``model``, and write each series' next-week prediction to ``forecasts``.

    The request count is excluded from the features because the request data ends before the latest incidents.
    """
    incidents = read_table(
        spark, incidents_path, INCIDENTS, input_format, CELL_INPUT_COLUMNS
    )
    features = checkpoint(
        drop_null_rows(build_lagged_counts(incidents), HISTORY_FEATURES)
    )
    is_latest = F.col("next_count").isNull()
    model_path = HISTORY_FOREST.fit(features.filter(~is_latest)).save(
        f"{output_path}/model"
    )
    scored = predict(load_model(model_path), features.filter(is_latest))
    forecasts = scored.select(
        *CELL_KEYS, "incident_cnt", F.col("prediction").alias("forecast")
    )
    return write_table(forecasts, f"{output_path}/forecasts")


@query
def weekly_forecast_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the weekly random forest on a random holdout, for all incidents and for violent ones."""
    output_path = new_temp_path(spark, "forecast-evaluation")
    return evaluate_weekly_forecast(
        spark, INCIDENTS.path(data_dir), SERVICE_REQUESTS.path(data_dir), output_path
    )


@query
def weekly_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of two naive next-week forecasts as baselines for the trained models."""
    return evaluate_naive_baselines(weekly_forecast_features(spark, data_dir))


@query
def weekly_forecast_yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every week of 2014-2018, training each year's forest on earlier years only."""
    return backtest_years(weekly_forecast_features(spark, data_dir))


@query
def weekly_covariate_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the request count, recent counts and categorical features each improve the weekly forecast."""
    return run_feature_ablation(weekly_forecast_features(spark, data_dir))


@query
def next_week_beat_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's violent and non-violent incident counts per beat, using a saved and reloaded forest."""
    return forecast_next_week(
        spark, INCIDENTS.path(data_dir), new_temp_path(spark, "next-week")
    )
