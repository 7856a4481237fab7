"""Pack documents into training sequences of several allowed lengths using best-fit-decreasing bin packing.

Best-fit packing keeps documents intact where concatenate-and-chunk would split them (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). Allowing several lengths keeps long documents intact too, while short ones go into
the sequences with the lowest cost per word.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import hash_partition_id, required_partition_count, stage


def sequence_costs(
    lengths: Iterable[int], overhead: float = 64, attention_length: float = 65_536
) -> dict[int, float]:
    """Return the cost of training on one sequence of each length, measured in words.

    Each sequence has a fixed ``overhead``. Attention raises the cost per word, doubling it at ``attention_length``.
    """
    return {
        length: overhead + length * (1 + length / attention_length)
        for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    size: Column,
    costs: Mapping[int, float],
    id_column: str = "doc_id",
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Pack every document into sequences whose allowed lengths are the keys of ``costs``.

    ``size`` may count words or tokens. Only documents that exceed the maximum sequence length are split, into pieces of
    that length plus a remainder. The result has one row per piece:

    - ``doc_id`` and ``copy``: the id and a 0-based index among rows with the same id and size, which are all packed;
    - ``start`` and ``length``: the piece's span within the document;
    - ``sequence_id``, ``position`` and ``capacity``: the sequence, the piece's offset in it, and the sequence length.

    A document with a zero, null or negative size yields one row of length 0 with no sequence. Null ids are kept.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, which are packed independently. Each shard has the
    corpus's size distribution, so this wastes about one sequence per shard. Ties are broken deterministically by id.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Permit at least one sequence length, and only positive ones.")
    doc_sizes = docs.select(id_column, F.greatest(size.cast("bigint"), F.lit(0))).toDF(
        "doc_id", "size"
    )
    pieces = stage(_split_into_pieces(doc_sizes, max(costs), shard_pieces), "pieces")

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "copy", "start")),
        ]
        shard = shard.drop_columns("shard").sort_by(sort_keys)
        bin_ids, positions, capacities = map(
            np.array, pack_best_fit(shard["length"].to_pylist(), costs)
        )
        assignments = {
            "sequence_id": (key[0].as_py() << 32) + bin_ids,
            "position": positions,
            "capacity": capacities[bin_ids],
        }
        return pa.table({**dict(zip(shard.column_names, shard.columns)), **assignments})

    null_assignments = dict.fromkeys(
        ("sequence_id", "position", "capacity"), F.lit(None).cast("bigint")
    )
    empty_pieces = pieces.filter(F.col("length") == 0).withColumns(null_assignments)
    shard_id = hash_partition_id(
        required_partition_count(pieces.count(), shard_pieces), *pieces.columns
    )
    sharded_pieces = pieces.filter(F.col("length") > 0).withColumn("shard", shard_id)
    return (
        sharded_pieces.groupBy("shard")
        .applyInArrow(pack_shard, empty_pieces.schema.toNullable())
        .unionByName(empty_pieces)
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack positive lengths, given in decreasing order. Return each piece's bin and offset, and each bin's capacity.

    Each piece goes into the open bin with the tightest fit, regardless of capacity. If none fits, a new bin is opened
    with the lowest expected cost per word. Finally, every bin is resized to the cheapest capacity that holds its load.
    """
    bin_ids, positions, loads = [], [], []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    remaining_length = sum(lengths)
    for length in lengths:
        index = bisect_left(free_spaces, length)
        if index < len(free_spaces):
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index], bins_by_free_space[free_space]
        else:
            free_space = _choose_bin_size(costs, length, lengths[-1], remaining_length)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += length
        remaining_length -= length
        if free_space - length not in bins_by_free_space:
            insort(free_spaces, free_space - length)
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    return (
        bin_ids,
        positions,
        [next(size for size in sizes_by_cost if size >= load) for load in loads],
    )


def _split_into_pieces(
    doc_sizes: DataFrame, max_length: int, batch_size: int
) -> DataFrame:
    """Split rows into ``(doc_id, copy, start, length)``. Duplicates are numbered in parallel batches to avoid skew."""
    last_copy = F.least(F.col("first_copy") + batch_size, "count") - 1
    return (
        doc_sizes.groupBy("doc_id", "size")
        .count()
        .withColumn("first_copy", _explode_offsets(F.col("count"), batch_size))
        .repartition("doc_id", "size", "first_copy")
        .withColumn("copy", F.explode(F.sequence("first_copy", last_copy)))
        .withColumn("start", _explode_offsets(F.col("size"), max_length))
        .select(
            "doc_id",
            "copy",
            "start",
            F.least(F.col("size") - F.col("start"), F.lit(max_length)).alias("length"),
        )
    )


def _explode_offsets(total: Column, step: int) -> Column:
    """Generate one row for offset 0 and one for each positive multiple of ``step`` below ``total``."""
    return F.explode(F.sequence(F.lit(0), F.greatest(total - 1, F.lit(0)), F.lit(step)))


def _choose_bin_size(
    costs: Mapping[int, float], length: int, min_length: int, remaining_length: int
) -> int:
    def cost_per_word(size: int) -> float:
        # Assume the next pieces are about this long. The leftover gap is wasted if even the shortest piece cannot fit.
        gap = size % length
        return costs[size] / min(
            remaining_length, size - gap if gap < min_length else size
        )

    return min(sorted(size for size in costs if size >= length), key=cost_per_word)
