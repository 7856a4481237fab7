"""Resample corpus sources to target weights, with a cap on epochs per source. Runs entirely in the JVM."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import unused_column_name, stage
from panelcast.operators.joins import broadcast_if_small
from panelcast.operators.ranking import number_rows
from panelcast.sources.workspace import scratch_folder

Weights = Mapping[str | None, float] | Sequence[float]

# The top 12 bits of the 62-bit sampling hash bucket a source into slices, so no window partition holds a whole source.
_SLICE_SHIFT = 50


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many times each document appears in a mix of ``budget_share`` times the corpus's total ``size``.

    The budget is allocated by weight. Each source is capped at ``max_epochs`` times its own size, and the excess is
    redistributed by weight. If all sources are capped, the mix stays under budget. ``weights`` is either a mapping from
    source to weight (0 for missing sources) or a sequence that is cycled over the sorted sources, nulls last.

    Every document appears once per full epoch of its source. The fractional epoch samples whole documents in a seeded
    random order, which brings the source to within half a document of its target. The result is deterministic.

    Returns every row with ``size``, ``source_size``, ``target`` (per source), ``copies`` and ``taken`` (size times
    copies), overwriting any columns of the same names. Null is treated as a source of its own. A null or negative size
    counts as 0, and a source of size 0 is not sampled. Rows with the same id are sampled together as one document, as
    are rows with a null id and the same size.
    """
    size = F.greatest(size.cast("bigint"), F.lit(0))
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), id_column, F.when(F.col(id_column).isNull(), size)), 2
    )
    with scratch_folder(docs.sparkSession, "mixing") as scratch_dir:
        doc_sizes = stage(
            docs.select(source_column, size, sample_hash).toDF(
                "source", "size", "draw"
            ),
            "sizes",
            scratch_dir,
        )
        doc_sizes = doc_sizes.withColumn("slice", F.shiftright("draw", _SLICE_SHIFT))
        slice_sizes = stage(
            doc_sizes.groupBy("source", "slice").agg(F.sum("size").alias("size")),
            "slices",
            scratch_dir,
        )
        source_sizes = slice_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = stage(_with_weights(source_sizes, weights), "sources", scratch_dir)
        plan = stage(
            _with_cutoffs(
                allocate_capped_targets(sources, budget_share, max_epochs),
                slice_sizes,
                doc_sizes,
            ),
            "mixing-plan",
        )

    plan_column = unused_column_name(docs, "plan")
    plan_struct = F.col(plan_column)
    copies = plan_struct["whole_epochs"] + (sample_hash < plan_struct["cutoff"]).cast(
        "bigint"
    )
    plan = broadcast_if_small(plan.select(F.struct("*").alias(plan_column)))
    new_columns = {
        "size": size,
        "source_size": plan_struct["source_size"],
        "target": plan_struct["target"],
        "copies": copies,
    }
    mixed_docs = (
        docs.join(plan, F.col(source_column).eqNullSafe(plan_struct["source"]))
        .withColumns(new_columns)
        .drop(plan_column)
    )
    return mixed_docs.withColumn("taken", F.col("size") * F.col("copies"))


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Explode each row from :func:`mix_sources` into ``copies`` rows, numbered by a 1-based ``epoch``."""
    return mixed_docs.filter(F.col("copies") > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )


def allocate_capped_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` to staged rows with ``source_size`` and ``weight``, using capped water-filling.

    The water level is the allocation per unit of weight. Each iteration clamps the sources that have reached their cap
    and raises the level to spread the remaining budget over the others. It converges when no new source is capped.
    """
    cap = F.col("source_size") * float(max_epochs)
    level, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = F.col("weight") * level < cap
        remaining_budget = F.sum("source_size") * float(budget_share) - F.sum(
            F.when(is_uncapped, 0.0).otherwise(cap)
        )
        uncapped_weight = F.sum(F.when(is_uncapped, F.col("weight")))
        next_level, num_uncapped = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight), F.count_if(is_uncapped)
        ).first()
        if next_level is None or num_uncapped == prev_num_uncapped:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = max(level, next_level)
        prev_num_uncapped = num_uncapped


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0.")
    weight_array = F.array(*(F.lit(float(value)) for value in values))
    if not isinstance(weights, Mapping):
        # Source cardinality can be high (e.g. one per web host), so avoid ranking in a single task.
        ranked = number_rows(sources, [F.asc_nulls_last("source")], "rank")
        return ranked.withColumn(
            "weight",
            F.get(weight_array, ((F.col("rank") - 1) % len(values)).cast("int")),
        ).drop("rank")
    position = F.array_position(
        F.lit(list(weights)).cast("array<string>"), F.col("source").cast("string")
    )
    mapped_weight = F.coalesce(
        F.get(weight_array, position.cast("int") - 1), F.lit(0.0)
    )
    return sources.withColumn(
        "weight",
        F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
            mapped_weight
        ),
    )


def _with_cutoffs(
    sources: DataFrame, slice_sizes: DataFrame, doc_sizes: DataFrame
) -> DataFrame:
    """Add each source's ``whole_epochs`` and the sampling hash ``cutoff`` below which a document gets an extra copy.

    A cumulative sum over slices locates the boundary slice where the fractional epoch ends. Only that slice is sorted.
    """
    whole_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = sources.withColumn("whole_epochs", whole_epochs)
    remainders = sources.select(
        "source",
        (F.col("target") - whole_epochs * F.col("source_size")).alias("missing"),
    )
    boundary_slices = (
        _join_by_source(slice_sizes, remainders)
        .withColumn("missing", F.col("missing") - _preceding_size_sum("slice"))
        .filter((F.col("missing") >= 0) & (F.col("missing") < F.col("size")))
        .drop("size")
    )
    boundary_docs = _join_by_source(doc_sizes, boundary_slices, "slice")
    sizes_by_hash = boundary_docs.groupBy("source", "missing", "draw").agg(
        F.sum("size").alias("size")
    )
    is_sampled = _preceding_size_sum("draw") + F.col("size") / 2 < F.col("missing")
    cutoff = F.coalesce(
        F.min(F.when(~F.col("is_taken"), F.col("draw"))), F.max("draw") + 1
    )
    cutoffs = (
        sizes_by_hash.withColumn("is_taken", is_sampled)
        .groupBy("source")
        .agg(cutoff.alias("cutoff"))
    )
    has_fractional_epoch = F.col("target") > F.col("whole_epochs") * F.col(
        "source_size"
    )
    plan = _join_by_source(sources, cutoffs, how="left")
    return plan.withColumn(
        "cutoff", F.coalesce(F.when(has_fractional_epoch, F.col("cutoff")), F.lit(0))
    )


def _preceding_size_sum(order_column: str) -> Column:
    return F.sum("size").over(
        Window.partitionBy("source").orderBy(order_column)
    ) - F.col("size")


def _join_by_source(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on ``source`` and ``keys``. Wrapping ``source`` in a struct makes that join key null-safe."""
    join_key = F.struct("source")
    joined = left.withColumn("key", join_key).join(
        right.withColumn("key", join_key).drop("source"), ["key", *keys], how
    )
    return joined.drop("key")
