"""Group near-duplicate texts by the Hamming distance between their SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import unused_column_name, stage, utf8
from panelcast.llm.linking import with_component_ids
from panelcast.llm.vantage_tree import find_close_pairs
from panelcast.operators.joins import hint_sort_merge
from panelcast.sources.workspace import scratch_folder

# Small enough that the per-batch bit counts fit in a uint16.
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: str | Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute a text's bigint fingerprint: the bits set in the XXH64 hashes of more than half of its shingles.

    A-Z are lowercased, words are split on ASCII whitespace, and a shingle is ``shingle_words`` consecutive words joined
    by spaces. Repeated shingles count each time. A text with fewer words forms a single shingle. Null texts and texts
    without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(text.as_py(), shingle_words, seed) for text in texts),
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "bigint")(utf8(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int = 32_768,
) -> DataFrame:
    """Return one ``(doc_id, fingerprint, component_id)`` row for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. The search is exact. Fingerprints are deduplicated first, so searching a
    large group of copies costs the same as searching one document.

    Null and empty texts form an ordinary group. Duplicate input rows produce duplicate output rows. Rows with a null id
    are linked too, but never supply the ``component_id``, which is null if every id in the group is null.
    """
    columns = F.col(id_column).alias("doc_id"), simhash(
        text_column, shingle_words
    ).alias("fingerprint")
    fingerprints = stage(docs.select(*columns), "fingerprints")
    groups = _group_fingerprints(fingerprints, max_distance, shard_size)
    return fingerprints.join(hint_sort_merge(groups), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int = 32_768,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`: the one with the smallest id.

    All columns are preserved. A row with a null id is kept only if every id in its group is null. Ties on id are broken
    by row contents, so the result is deterministic.
    """
    join_key = unused_column_name(docs, "key")
    rank_column = unused_column_name(docs, "place")
    doc_id = F.col(id_column)
    sort_key = F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("id"),
        F.xxhash64(text_column).alias("text"),
    )
    fingerprints = docs.select(
        sort_key.alias("doc_id"),
        simhash(text_column, shingle_words).alias("fingerprint"),
    )
    groups = _group_fingerprints(fingerprints, max_distance, shard_size)
    canonical_keys = groups.filter(F.col("first_id") == F.col("component_id")).select(
        F.col("first_id").alias(join_key)
    )
    # A staged struct has nullable fields. Cast up front, since a cast in the join would shuffle the texts again.
    sort_key = sort_key.cast(canonical_keys.schema[join_key].dataType)
    return (
        docs.withColumns(
            {
                join_key: sort_key,
                rank_column: F.to_json(F.struct("*").dropFields(text_column)),
            }
        )
        .withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(join_key).orderBy(rank_column)),
        )
        .filter(F.col(rank_column) == 1)
        .join(hint_sort_merge(canonical_keys), join_key)
        .drop(join_key, rank_column)
    )


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its smallest id (``first_id``) and the smallest id in its component."""
    with scratch_folder(fingerprints.sparkSession, "simhash") as scratch_dir:
        nodes = stage(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
            "classes",
            scratch_dir,
        )
        edges = stage(
            find_close_pairs(nodes, max_distance, shard_size, spanning=True),
            "links",
            scratch_dir,
        )
        return stage(
            with_component_ids(nodes, "fingerprint", edges, scratch_dir),
            "fingerprint-groups",
        )


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingle_cnt = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, shingle_cnt, _SHINGLE_BATCH_SIZE):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + i : start + i + _SHINGLE_BATCH_SIZE]
                    for i in range(width)
                )
            ),
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(seed))), np.uint8
        )
        bit_counts += (
            np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_cnt).tobytes(), signed=True
    )
