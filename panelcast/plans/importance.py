"""Feature importances for the weekly and profit random forest models."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.catalog import query
from panelcast.models.trees import TreeEnsemble
from panelcast.plans.profit_backtest import PROFIT_FOREST
from panelcast.plans.profit_folds import build_model_rows, staged
from panelcast.plans.weekly_features import weekly_forecast_features
from panelcast.plans.weekly_forecast import WEEKLY_FOREST
from panelcast.session import map_concurrently
from panelcast.sources.readers import create_local_dataframe, load
from panelcast.sources.schemas import TRADE_BARS
from panelcast.sources.workspace import checkpoint


def rank_feature_importances(
    model_name: str, ensemble: TreeEnsemble, train_df: DataFrame
) -> DataFrame:
    """Fit the ensemble on all of ``train_df`` and rank features by their share of the total variance reduction.

    Importances of one-hot encoded features are summed under their source column. Empty input yields no rows.
    """
    model = ensemble.fit(train_df)
    ranking = sorted(
        model.importances(train_df).items(), key=lambda entry: (-entry[1], entry[0])
    )
    records = [
        {
            "model": model_name,
            "rank": rank,
            "feature": feature,
            "importance": score,
            "train_rows": model.train_rows,
        }
        for rank, (feature, score) in enumerate(ranking, start=1)
    ]
    schema = (
        "model string, rank int, feature string, importance double, train_rows bigint"
    )
    return create_local_dataframe(train_df.sparkSession, records, schema)


@query
def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of the weekly and profit random forests by importance."""

    def rank_weekly() -> DataFrame:
        return rank_feature_importances(
            "weekly",
            WEEKLY_FOREST,
            checkpoint(weekly_forecast_features(spark, data_dir)),
        )

    def rank_profit() -> DataFrame:
        with staged(build_model_rows(load(spark, data_dir, TRADE_BARS))) as train_df:
            return rank_feature_importances("profit", PROFIT_FOREST, train_df)

    return DataFrame.unionByName(
        *map_concurrently(spark, lambda rank_fn: rank_fn(), [rank_weekly, rank_profit])
    )
