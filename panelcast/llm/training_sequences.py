"""Assemble training sequences from document contents using best-fit packing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import stage
from panelcast.llm.packing import pack_sequences
from panelcast.operators.joins import hint_sort_merge


def build_sequences(
    docs: DataFrame,
    items: Column,
    costs: Mapping[int, float],
    id_column: str = "doc_id",
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Pack each row's ``items`` array, such as words or token ids, using :func:`~.packing.pack_sequences`.

    Returns one row per sequence: ``sequence_id``, ``capacity``, the concatenated ``items`` without padding, and the
    ordered ``pieces``. Each piece has its ``position`` in the sequence, from which attention masks can be derived, and
    its source ``doc_id``, ``start`` and ``length``.

    Duplicate rows are each packed, and ids may be duplicated or null. Null and empty arrays are skipped, and empty
    input produces no sequences.
    """
    non_empty_df = (
        docs.select(id_column, items)
        .toDF("doc_id", "items")
        .filter(F.size("items") > 0)
    )
    keyed_df = non_empty_df.withColumn(
        "key", F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    )
    layout_df = pack_sequences(
        keyed_df, F.size("items"), costs, "key", shard_pieces
    ).withColumnRenamed("doc_id", "key")
    # Deduplicate and stage the pieces so that Spark can split skewed join partitions for heavily duplicated rows.
    contents_df = stage(
        _cut(keyed_df, max(costs)).dropDuplicates(["key", "start"]), "piece-contents"
    )

    # The collected list is bounded: a sequence has at most ``capacity`` pieces.
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("position", "doc_id", "start", "length", "items"))
    )
    return (
        layout_df.join(hint_sort_merge(contents_df), ["key", "start"])
        .groupBy("sequence_id", "capacity")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "capacity",
            F.flatten("pieces.items").alias("items"),
            F.transform("pieces", lambda piece: piece.dropFields("items")).alias(
                "pieces"
            ),
        )
    )


def _cut(keyed_df: DataFrame, max_length: int) -> DataFrame:
    """Split each array into pieces of ``max_length`` items, one row per piece. The last piece may be shorter."""

    def slice_piece(start: Column) -> Column:
        return F.struct(
            start.cast("bigint").alias("start"),
            F.slice("items", start + 1, max_length).alias("items"),
        )

    starts = F.sequence(F.lit(0), F.size("items") - 1, F.lit(max_length))
    return keyed_df.select("key", "doc_id", F.inline(F.transform(starts, slice_piece)))
