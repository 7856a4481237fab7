"""Features for the weekly forecast: counts per beat and week, with lags, a label and the city-wide request count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import query
from panelcast.models.encoding import (
    FEATURES_COLUMN,
    category_indexes,
    build_feature_encoder,
    nonzero_entries,
    get_slot_source_columns,
)
from panelcast.models.splits import is_training_row
from panelcast.operators.grouping import count_by
from panelcast.operators.panel import add_lags_and_target, lag_names
from panelcast.operators.projection import drop_null_rows
from panelcast.plans.incidents import (
    CELL_KEYS,
    SERIES_KEYS,
    YEAR_WEEK,
    select_dated_requests,
    select_incident_cells,
    year_and_week,
)
from panelcast.sources.readers import load
from panelcast.sources.schemas import INCIDENTS, SERVICE_REQUESTS
from panelcast.sources.workspace import checkpoint

# The forecast uses three categorical features, the request count, and the current count with eight row-based lags.
LAGS = 8
CATEGORIES = ("beat", "year", "week")
HISTORY_FEATURES = ("incident_cnt", *lag_names(LAGS))
NUMERIC_FEATURES = ("complaint_cnt", *HISTORY_FEATURES)

# The random split trains on TRAIN_FRACTION of the rows; the temporal split trains on years through LAST_TRAINING_YEAR.
TRAIN_FRACTION = 0.75
SPLIT_SEED = 10
LAST_TRAINING_YEAR = 2016

CELL_COUNTS_SCHEMA = "beat string, violent int, year int, week int, incident_cnt bigint"


def count_incidents_by_cell(
    incidents: DataFrame, use_iso_year: bool = False
) -> DataFrame:
    """Compute ``incident_cnt`` for every weekly cell that has incidents."""
    return count_by(
        select_incident_cells(incidents, use_iso_year), CELL_KEYS, "incident_cnt"
    )


def count_requests_by_year_week(
    requests: DataFrame, use_iso_year: bool = False
) -> DataFrame:
    """Compute the city-wide ``complaint_cnt`` for each year and week with requests. Requests are not deduplicated."""
    return count_by(
        select_dated_requests(requests),
        year_and_week("day", use_iso_year),
        "complaint_cnt",
    )


def join_request_counts(cells: DataFrame, weekly_requests: DataFrame) -> DataFrame:
    """Left join :func:`count_requests_by_year_week` onto the cells. The count is null for weeks with no requests."""
    # Request dates have four-digit years, so there are under 530,000 weeks to broadcast for any input.
    joined = cells.join(F.broadcast(weekly_requests), list(YEAR_WEEK), "left")
    return joined.select(*cells.columns, "complaint_cnt")


def build_lagged_counts(
    incidents: DataFrame, lags: int = LAGS, use_iso_year: bool = False
) -> DataFrame:
    """Add lags and ``next_count`` to :func:`count_incidents_by_cell`. Both are row-based, so they skip empty weeks."""
    return add_lags_and_target(
        count_incidents_by_cell(incidents, use_iso_year),
        SERIES_KEYS,
        YEAR_WEEK,
        "incident_cnt",
        lags,
        "next_count",
    )


def build_forecast_features(
    incidents: DataFrame,
    requests: DataFrame,
    lags: int = LAGS,
    use_iso_year: bool = False,
) -> DataFrame:
    """Return cells with all lags, a label and a request count. Dropped cells still contribute to other cells' lags."""
    panel = join_request_counts(
        build_lagged_counts(incidents, lags, use_iso_year),
        count_requests_by_year_week(requests, use_iso_year),
    )
    return drop_null_rows(
        panel.select(
            *CELL_KEYS, "incident_cnt", "complaint_cnt", *lag_names(lags), "next_count"
        )
    )


def build_panel_with_status(
    incidents: DataFrame, requests: DataFrame, lags: int = LAGS
) -> DataFrame:
    """Return every cell with a ``status``: the first reason :func:`build_forecast_features` drops it, or ``usable``."""
    status = (
        F.when(F.col(lag_names(lags)[-1]).isNull(), "short_history")
        .when(F.col("next_count").isNull(), "no_label")
        .when(F.col("complaint_cnt").isNull(), "no_requests")
        .otherwise("usable")
    )
    panel = join_request_counts(
        build_lagged_counts(incidents, lags), count_requests_by_year_week(requests)
    )
    return panel.select(
        *CELL_KEYS, "incident_cnt", "complaint_cnt", status.alias("status")
    )


def with_holdout_side(
    features: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``side``: ``train`` with probability ``train_fraction``, else ``test``. Deterministic per seed and cell."""
    return features.withColumn(
        "side",
        F.when(is_training_row(CELL_KEYS, train_fraction, seed), "train").otherwise(
            "test"
        ),
    )


def encode_feature_vectors(
    features: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Encode each row as a sparse feature vector, fitting the encoder on years through ``last_training_year``."""
    features = checkpoint(features)
    encoder = build_feature_encoder(CATEGORIES, NUMERIC_FEATURES).fit(
        features.filter(F.col("year") <= last_training_year)
    )
    encoded = encoder.transform(features)
    return encoded.withColumn(
        "entries", nonzero_entries(F.col(FEATURES_COLUMN))
    ).select(
        *CELL_KEYS,
        F.lit(
            len(get_slot_source_columns(encoded, CATEGORIES, NUMERIC_FEATURES))
        ).alias("vector_size"),
        F.col("entries.slot").alias("slots"),
        F.col("entries.value").alias("slot_values"),
    )


@query
def weekly_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count city-wide vacant-building reports per week, the forecast's exogenous feature."""
    return count_requests_by_year_week(load(spark, data_dir, SERVICE_REQUESTS))


@query
def weekly_beat_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly violent and non-violent counts per beat with the request count, flagging rows the forecast can use."""
    return build_panel_with_status(
        load(spark, data_dir, INCIDENTS), load(spark, data_dir, SERVICE_REQUESTS)
    )


@query
def weekly_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast's feature table: weekly counts per beat, eight lags, the request count and the next count."""
    return build_forecast_features(
        load(spark, data_dir, INCIDENTS), load(spark, data_dir, SERVICE_REQUESTS)
    )


@query
def weekly_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency-ordered category indexes used to encode the forecast's beats, years and weeks."""
    return category_indexes(weekly_forecast_features(spark, data_dir), CATEGORIES)


@query
def weekly_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the forecast's rows as feature vectors, with categories fitted through 2016 and a slot for unseen ones."""
    return encode_feature_vectors(weekly_forecast_features(spark, data_dir))


@query
def weekly_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 75/25 train/test split of the forecast's rows."""
    return with_holdout_side(weekly_forecast_features(spark, data_dir)).select(
        *CELL_KEYS, "side"
    )
