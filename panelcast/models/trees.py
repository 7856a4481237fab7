"""Random forest and gradient-boosted tree regressors, evaluated against a training-mean baseline."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.metrics import mape, mse
from panelcast.models.encoding import (
    FEATURES_COLUMN,
    build_feature_encoder,
    get_slot_source_columns,
)
from panelcast.models.memory import reserved_cache
from panelcast.models.pruning import cut_forest
from panelcast.operators.projection import has_no_null
from panelcast.session import map_concurrently

# Below the minimum, scheduling overhead exceeds a task's training time. Above the maximum, its rows exceed its memory.
_FEWEST_ROWS_PER_TASK = 5_000
_MOST_ROWS_PER_TASK = 2_000_000

# The learner caches each row as a few objects, with one integer per binned feature and one per tree's sample count.
_BYTES_PER_ROW, _BYTES_PER_INTEGER = 96, 4


class Labels(NamedTuple):
    """Summary statistics of the training labels, required before fitting."""

    row_cnt: int
    total: float | None
    lowest: float | None
    highest: float | None

    @staticmethod
    def aggregates(label_col: str) -> list[Column]:
        return [F.count("*"), F.sum(label_col), F.min(label_col), F.max(label_col)]

    @classmethod
    def combined(cls, partials: list["Labels"]) -> "Labels":
        if not partials:
            return cls(0, None, None, None)
        row_cnts, totals, minimums, maximums = zip(*partials)
        return cls(sum(row_cnts), sum(totals), min(minimums), max(maximums))


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble specification: label column, feature columns and hyperparameters."""

    label: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...] = ()
    boosted: bool = False
    tree_cnt: int = 20
    max_depth: int = 5
    seed: int = 10

    def fit(
        self, train_df: DataFrame, label_stats: Labels | None = None
    ) -> "FittedEnsemble":
        """Fit the feature encoder and the trees on ``train_df`` only. If it is empty, the result has no model.

        The model is deterministic for the same rows and seed, regardless of partitioning, row order or cluster size.
        Passing precomputed ``label_stats`` saves a pass over the data. Concurrent fits wait if cache memory is short.
        """
        label_stats = label_stats or Labels(
            *train_df.agg(*Labels.aggregates(self.label)).first()
        )
        if label_stats.row_cnt == 0:
            return FittedEnsemble(self, model=None, train_rows=0, baseline=None)

        encoder = build_feature_encoder(self.categories, self.numbers).fit(train_df)
        feature_cnt = (
            encoder.transform(train_df.select(*self._inputs))
            .schema[FEATURES_COLUMN]
            .metadata["ml_attr"]["num_attrs"]
        )
        encoded_df = self._encoded(train_df, encoder, label_stats.row_cnt)
        # Treat one-hot features as numeric. They split equally well, and MLlib rejects categoricals on one-row input.
        examples_df = encoded_df.withMetadata(
            FEATURES_COLUMN, {"ml_attr": {"num_attrs": feature_cnt}}
        )
        with reserved_cache(
            train_df.sparkSession, self._binned_bytes(label_stats.row_cnt, feature_cnt)
        ):
            # The learner scans its input three times before caching a binned copy. Use disk to leave memory for that.
            examples_df.persist(StorageLevel.DISK_ONLY)
            try:
                tree_model = self._learner().fit(examples_df)
            finally:
                examples_df.unpersist()

        # A tree with an empty bootstrap sample predicts 0, which can pull a tiny forest outside the label range.
        clamp_expr = f"greatest(double({label_stats.lowest}), least(double({label_stats.highest}), estimate))"
        clamp = SQLTransformer(
            statement=f"SELECT *, {clamp_expr} AS prediction FROM __THIS__"
        )
        model = PipelineModel([*encoder.stages, tree_model, clamp])
        return FittedEnsemble(
            self, model, label_stats.row_cnt, label_stats.total / label_stats.row_cnt
        )

    def fit_depths(
        self, train_df: DataFrame, depths: Sequence[int]
    ) -> list["FittedEnsemble"]:
        """Fit one ensemble for each ``max_depth`` in ``depths``. See :meth:`fit`.

        A random forest grows level by level, so with the same rows and seed only the deepest one needs training and the
        rest are pruned from it. Boosted models are trained separately, since each tree corrects the previous ones.
        """
        spark = train_df.sparkSession
        if self.boosted or not depths:
            return map_concurrently(
                spark,
                lambda depth: replace(self, max_depth=depth).fit(train_df),
                depths,
            )
        deepest = replace(self, max_depth=max(depths)).fit(train_df)

        def prune_to_depth(depth: int) -> FittedEnsemble:
            model = deepest.model
            if model is not None and depth < deepest.spec.max_depth:
                *encoder_stages, forest, clamp = model.stages
                model = PipelineModel(
                    [*encoder_stages, cut_forest(spark, forest, depth), clamp]
                )
            return replace(deepest, spec=replace(self, max_depth=depth), model=model)

        return map_concurrently(spark, prune_to_depth, depths)

    def trial(
        self, train_df: DataFrame, test_df: DataFrame, label_stats: Labels | None = None
    ) -> dict[str, float | None]:
        """Fit on ``train_df`` and return the :meth:`~FittedEnsemble.evaluate` metrics for ``test_df``."""
        return self.fit(train_df, label_stats).evaluate(test_df)

    @property
    def _inputs(self) -> tuple[str, ...]:
        return (*self.categories, *self.numbers)

    def _learner(self) -> GBTRegressor | RandomForestRegressor:
        column_params = {
            "featuresCol": FEATURES_COLUMN,
            "labelCol": self.label,
            "predictionCol": "estimate",
        }
        if self.boosted:
            return GBTRegressor(
                maxIter=self.tree_cnt,
                maxDepth=self.max_depth,
                seed=self.seed,
                **column_params,
            )
        return RandomForestRegressor(
            numTrees=self.tree_cnt,
            maxDepth=self.max_depth,
            seed=self.seed,
            **column_params,
        )

    def _binned_bytes(self, row_cnt: int, feature_cnt: int) -> int:
        subsample_cnt = 1 if self.boosted else self.tree_cnt
        return row_cnt * (
            _BYTES_PER_ROW + _BYTES_PER_INTEGER * (feature_cnt + subsample_cnt)
        )

    def _encoded(
        self, train_df: DataFrame, encoder: PipelineModel, row_cnt: int
    ) -> DataFrame:
        """Return the encoded feature vectors and labels, deterministically partitioned and sorted.

        Without categorical columns, the features are shuffled as one array. That halves the size of an all-integer row
        and converts to a vector faster than separate columns. A null raises an error, as it does in the encoder.
        """
        if self.categories:
            return encoder.transform(
                self._in_fixed_layout(train_df, row_cnt, self._inputs)
            ).select(FEATURES_COLUMN, self.label)
        dtypes = dict(train_df.dtypes)
        element_type = (
            "int"
            if all(dtypes.get(name) == "int" for name in self.numbers)
            else "double"
        )
        features = F.expr(
            f"array({', '.join(f'{element_type}({name})' for name in self.numbers)})"
        )
        validated = F.when(has_no_null(self.numbers), features).otherwise(
            F.raise_error("Encountered null in an input.")
        )
        packed_df = self._in_fixed_layout(
            train_df, row_cnt, [validated.alias(FEATURES_COLUMN)]
        )
        return packed_df.select(
            array_to_vector(F.col(FEATURES_COLUMN)).alias(FEATURES_COLUMN), self.label
        )

    def _in_fixed_layout(
        self, train_df: DataFrame, row_cnt: int, feature_cols: Sequence[str | Column]
    ) -> DataFrame:
        """Repartition and sort the rows by a content hash, because MLlib samples by row position."""
        partition_cnt = math.ceil(
            max(
                math.sqrt(row_cnt / _FEWEST_ROWS_PER_TASK),
                row_cnt / _MOST_ROWS_PER_TASK,
            )
        )
        hash_expr = f"xxhash64({', '.join(sorted(train_df.columns))}) AS _content"
        hashed_df = train_df.select(*feature_cols, self.label, F.expr(hash_expr))
        return hashed_df.repartition(partition_cnt, "_content").sortWithinPartitions(
            "_content"
        )


@dataclass(frozen=True)
class FittedEnsemble:
    """A fitted :class:`TreeEnsemble`. ``baseline`` is the mean training label."""

    spec: TreeEnsemble
    model: PipelineModel | None
    train_rows: int
    baseline: float | None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``baseline`` and ``prediction`` columns; both are null if the training set was empty."""
        return predict(
            self.model, df.withColumn("baseline", F.lit(self.baseline).cast("double"))
        )

    def evaluate(self, test_df: DataFrame) -> dict[str, float | None]:
        """Compute row counts and error metrics for the model and the baseline in one pass over ``test_df``.

        ``scored_rows`` counts the test rows with a nonzero label, for which the percentage error is defined.
        """
        label_col = self.spec.label
        metrics_df = self.score(test_df).agg(
            F.count("*").alias("test_rows"),
            F.count_if(F.col(label_col) != 0).alias("scored_rows"),
            mse(label_col, "prediction").alias("mse"),
            mse(label_col, "baseline").alias("baseline_mse"),
            mape(label_col, "prediction").alias("mape"),
            mape(label_col, "baseline").alias("baseline_mape"),
        )
        return {"train_rows": self.train_rows, **metrics_df.first().asDict()}

    def importances(self, df: DataFrame) -> dict[str, float]:
        """Return each input column's importance (share of variance reduction). Only the schema of ``df`` is used."""
        if self.model is None:
            return {}
        source_cols = get_slot_source_columns(
            self.model.transform(df), self.spec.categories, self.spec.numbers
        )
        importance_by_col = Counter()
        for name, importance in zip(
            source_cols,
            self.model.stages[-2].featureImportances.toArray().tolist(),
            strict=True,
        ):
            importance_by_col[name] += importance
        return dict(importance_by_col)

    def save(self, path: str) -> str:
        """Save the model with its feature encoder and return the path.

        If there is no model, save one that predicts null, so a stale model from an earlier run is never loaded instead.
        """
        (self.model or _null_model()).write().overwrite().save(path)
        return path


def load_model(path: str | None) -> PipelineModel | None:
    """Load a model saved by :meth:`FittedEnsemble.save`, or return ``None`` if no path is given."""
    return PipelineModel.load(path) if path else None


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` column, which is null if there is no model."""
    scored_df = (model or _null_model()).transform(df)
    return scored_df.drop(*set(scored_df.columns) - {*df.columns, "prediction"})


def _null_model() -> PipelineModel:
    return PipelineModel(
        [SQLTransformer(statement="SELECT *, double(NULL) AS prediction FROM __THIS__")]
    )
