"""Encode categorical and numeric columns as feature vectors."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.grouping import count_by

FEATURES_COLUMN = "features"


def build_feature_encoder(
    categoricals: Sequence[str], numbers: Sequence[str]
) -> Pipeline:
    """Build a pipeline that adds the ``features`` vector: one-hot encoded categorical columns, then numeric columns.

    Each categorical column gets one slot per value seen during fitting, ordered by descending frequency with ties
    broken lexicographically, plus a final slot for unseen values.
    """
    one_hot_columns = [_one_hot_name(name) for name in categoricals]
    assembler = VectorAssembler(
        inputCols=[*one_hot_columns, *numbers], outputCol=FEATURES_COLUMN
    )
    if not categoricals:
        return Pipeline(stages=[assembler])

    # MLlib names each slot after its value and rejects empty names, so prefix every value.
    prefix_exprs = ", ".join(
        f"concat('=', CAST({name} AS STRING)) AS {name}_text" for name in categoricals
    )
    text_columns = [f"{name}_text" for name in categoricals]
    index_columns = [f"{name}_index" for name in categoricals]
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {prefix_exprs} FROM __THIS__"),
            StringIndexer(
                inputCols=text_columns, outputCols=index_columns, handleInvalid="keep"
            ),
            OneHotEncoder(
                inputCols=index_columns, outputCols=one_hot_columns, dropLast=False
            ),
            assembler,
        ]
    )


def get_slot_source_columns(
    encoded_df: DataFrame, categoricals: Sequence[str], numbers: Sequence[str]
) -> list[str]:
    """Return the source column name for each slot of the feature vectors in ``encoded_df``."""
    widths = {
        name: encoded_df.schema[_one_hot_name(name)].metadata["ml_attr"]["num_attrs"]
        for name in categoricals
    }
    return [name for name, width in widths.items() for _ in range(width)] + list(
        numbers
    )


def nonzero_entries(vector: Column) -> Column:
    """Return the non-zero entries of a dense or sparse vector as an array of ``(slot, value)``, in slot order."""
    vector_struct = F.unwrap_udt(vector)
    slots = F.coalesce(
        vector_struct["indices"],
        F.sequence(F.lit(0), F.size(vector_struct["values"]) - 1),
    )
    entries = F.arrays_zip(slots.alias("slot"), vector_struct["values"].alias("value"))
    return F.filter(entries, lambda entry: entry["value"] != 0)


def category_indexes(df: DataFrame, categoricals: Sequence[str]) -> DataFrame:
    """Return the category-to-index mapping that :func:`build_feature_encoder` would learn from ``df``.

    The columns are ``feature``, ``category`` (as a string), ``row_cnt`` and a zero-based ``category_index``. Rows are
    aggregated first, so the window holds only one row per category, the same size as the model's own dictionary.
    """
    text_df = df.select(*(F.col(name).cast("string") for name in categoricals))
    counts = count_by(
        text_df.unpivot([], list(categoricals), "feature", "category"),
        ["feature", "category"],
        "row_cnt",
    )
    by_frequency = Window.partitionBy("feature").orderBy(F.desc("row_cnt"), "category")
    return counts.withColumn("category_index", F.row_number().over(by_frequency) - 1)


def _one_hot_name(column_name: str) -> str:
    return f"{column_name}_one_hot"
