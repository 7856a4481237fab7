"""Build packed training sequences from raw documents: filter, deduplicate documents and passages, mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the document schema. None of these stages reads another table from the data directory ``sf_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import recipe
from panelcast.llm.frames import stage, word_count
from panelcast.llm.mixing import mix_sources, explode_copies
from panelcast.llm.packing import pack_sequences
from panelcast.llm.quality import fit_quality_model, score_quality
from panelcast.llm.queries import read_corpus_table
from panelcast.llm.relative_lz import remove_repeated_passages
from panelcast.llm.simhash import drop_near_duplicates
from panelcast.sources.workspace import new_temp_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    return (
        score_quality(docs, fit_quality_model(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id (nulls last)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), **recipe.SIMHASH_PARAMS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document, and drop documents that are fully duplicated.

    All other rows are unchanged, including those with null or empty text.
    """
    has_removed_words = F.col("n_removed") > 0
    return (
        remove_repeated_passages(
            docs.select(*DOCUMENT_COLUMNS), recipe.MIN_DUPLICATE_WORDS
        )
        .filter(~has_removed_words | (F.col("n_removed") < F.col("n_words")))
        .withColumn(
            "n_chars",
            F.when(has_removed_words, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight. Copies keep their id."""
    return explode_copies(
        mix_sources(docs, word_count("text"), **recipe.MIX_PARAMS)
    ).select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of every row, including copies, into training sequences. Rows without words get no sequence."""
    return pack_sequences(docs, word_count("text"), recipe.SEQUENCE_COSTS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the sequence assignments for the mixed corpus.

    Each stage's output is written under its name and read back. ``output_path`` must not already contain these names,
    and defaults to a new directory in the shared workspace.
    """
    output_dir = output_path or new_temp_path(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name, output_dir)
    return docs
