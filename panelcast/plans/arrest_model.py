"""Train a classifier that predicts whether an incident leads to an arrest, and score incidents from later years."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.functions.metrics import mse
from panelcast.functions.parsing import parse_flag
from panelcast.models.encoding import FEATURES_COLUMN, build_feature_encoder
from panelcast.operators.grouping import count_by
from panelcast.operators.projection import drop_null_rows, with_columns_once
from panelcast.plans.incidents import occurred_time, stored_year
from panelcast.plans.profiles import ARREST_BUCKETS
from panelcast.sources.readers import read_table
from panelcast.sources.schemas import INCIDENTS
from panelcast.sources.workspace import checkpoint, new_temp_path
from panelcast.sources.writers import write_ordered_csv, write_table

CATEGORIES = ("primary_type", "premises", "beat", "domestic", *ARREST_BUCKETS)

# The L2 penalty corresponds to a Gaussian prior with this precision on each coefficient, so it shrinks with row count.
_PRIOR_PRECISION = 2.0
_MAX_ITERATIONS = 30


def build_arrest_examples(incidents: DataFrame) -> DataFrame:
    """Return the ID, ``year``, ``arrest`` flag and ``CATEGORIES`` of incidents with a valid flag, time and year.

    Categorical values are prefixed strings, so nulls can be encoded as a separate category.
    """
    flags = {name: parse_flag(F.col(name)) for name in ("arrest", "domestic")}
    parsed = with_columns_once(
        incidents, time=occurred_time(), year=stored_year(), **flags
    )
    valid = drop_null_rows(parsed, ["time", "year", "arrest"])
    bucketed = valid.withColumns(
        {name: bucket_fn("time") for name, bucket_fn in ARREST_BUCKETS.items()}
    )
    category_exprs = (
        f"coalesce(concat('is ', {name}), 'unknown') AS {name}" for name in CATEGORIES
    )
    return bucketed.selectExpr("incident_id", "year", "arrest", *category_exprs)


def fit_arrest_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on one-hot encoded categories, adding the training arrest rate as ``baseline``.

    Identical examples are aggregated into one weighted row. If the input is empty, the model only adds a null baseline.
    """
    counts = checkpoint(
        count_by(
            examples,
            [*CATEGORIES, F.col("arrest").cast("double").alias("label")],
            "weight",
        )
    )
    row_cnt, arrest_cnt = counts.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    ).first()
    arrest_rate = arrest_cnt / row_cnt if row_cnt else "NULL"
    baseline = SQLTransformer(
        statement=f"SELECT *, double({arrest_rate}) AS baseline FROM __THIS__"
    )
    if not row_cnt:
        return PipelineModel([baseline])

    encoder = build_feature_encoder(CATEGORIES, numbers=()).fit(counts)
    params = {
        "regParam": _PRIOR_PRECISION / row_cnt,
        "standardization": False,
        "maxIter": _MAX_ITERATIONS,
    }
    estimator = LogisticRegression(
        featuresCol=FEATURES_COLUMN, weightCol="weight", family="binomial", **params
    )
    return PipelineModel(
        [*encoder.stages, estimator.fit(encoder.transform(counts)), baseline]
    )


def score_arrests(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each example's ``baseline`` and arrest ``probability``. Unseen categories do not affect the score."""
    scored = model.transform(examples)
    probability = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else F.col("baseline")
    )
    return scored.select(
        "incident_id", "year", "arrest", "baseline", probability.alias("probability")
    )


def compute_yearly_errors(scores: DataFrame) -> DataFrame:
    return (
        scores.withColumn("outcome", F.col("arrest").cast("int"))
        .groupBy("year")
        .agg(
            F.count("*").alias("row_cnt"),
            F.avg("outcome").alias("arrest_share"),
            F.avg("probability").alias("mean_probability"),
            mse("outcome", "probability").alias("mse"),
            mse("outcome", "baseline").alias("baseline_mse"),
        )
    )


@job
def predict_arrests(
    spark: SparkSession,
    incidents_path: str,
    output_path: str,
    input_format: str | None = None,
    last_training_year: int = 2017,
) -> DataFrame:
    """Train and save an arrest ``model``, then write its ``scores`` and yearly ``errors`` for the holdout years."""
    columns = [
        "incident_id",
        "occurred_at",
        "incident_year",
        "arrest",
        "primary_type",
        "premises",
        "beat",
        "domestic",
    ]
    examples = build_arrest_examples(
        read_table(spark, incidents_path, INCIDENTS, input_format, columns)
    )
    is_training = F.col("year") <= last_training_year
    model_path = f"{output_path}/model"
    fit_arrest_model(examples.filter(is_training)).write().overwrite().save(model_path)
    scores = score_arrests(
        PipelineModel.load(model_path), examples.filter(~is_training)
    )
    saved_scores = write_table(scores, f"{output_path}/scores")
    write_ordered_csv(
        compute_yearly_errors(saved_scores), f"{output_path}/errors", ["year"]
    )
    return saved_scores


@query
def arrest_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrest probability of each incident from 2018 onward with a saved model trained on earlier years."""
    return predict_arrests(
        spark, INCIDENTS.path(data_dir), new_temp_path(spark, "arrest-model")
    )
