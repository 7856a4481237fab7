"""Exact token counts for documents and all their prefixes, for token budgets and truncation without re-encoding."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from panelcast.llm.frames import unused_column_name, utf8
from panelcast.llm.prefix_bpe import PrefixCounter, Vocabulary, load_vocabulary

_COUNT_COLUMN_TYPES = {
    "n_bytes": pa.int64(),
    "n_tokens": pa.int64(),
    "fitting_chars": pa.int64(),
    "fitting_tokens": pa.int64(),
}


def tokenizer_path(file_name: str) -> str:
    """Return the path of a file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int,
    keep_prefix_counts: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Count the tokens in each full text, matching the ``tokenizers`` library with no special tokens added.

    ``tokenizer_file`` contains a byte-level BPE tokenizer and is read only on the driver. The following columns are
    added to every row, replacing existing columns of the same name:

    - ``n_bytes`` and ``n_tokens``;
    - ``fitting_chars`` and ``fitting_tokens``: the longest prefix that has at most ``limit`` tokens when encoded on its
      own. Adding a character can reduce the token count, so this is not always where the first ``limit`` tokens end;
    - with ``keep_prefix_counts``, ``prefix_tokens``, where element ``i`` is the count for the first ``i`` characters.
      Persist it to evaluate other budgets with :func:`prefix_token_count` and :func:`longest_prefix_within`.

    Null text is treated as empty, so all its counts are 0. A special token string counts as one token, and invalid
    UTF-8 bytes are decoded as the replacement character.
    """
    if limit < 0:
        raise ValueError("The limit must not be negative.")
    # Broadcast a plain tuple: unlike task code, broadcasts pickle classes by name, and executors may lack the import.
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        tuple(load_vocabulary(tokenizer_file))
    )
    schema = pa.struct(
        {**_COUNT_COLUMN_TYPES, "prefix_tokens": pa.list_(pa.int32())}
        if keep_prefix_counts
        else _COUNT_COLUMN_TYPES
    )

    def build_row(text: bytes, prefix_counts: np.ndarray) -> tuple:
        max_chars = np.flatnonzero(prefix_counts <= limit)[-1]
        return (
            len(text),
            prefix_counts[-1],
            max_chars,
            prefix_counts[max_chars],
            prefix_counts,
        )[: schema.num_fields]

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(Vocabulary(*vocabulary.value))
        for batch in batches:
            texts = (text.as_py() for text in batch)
            yield pa.array(
                [
                    build_row(text, counter.counts(text.decode(errors="replace")))
                    for text in texts
                ],
                schema,
            )

    temp_column = unused_column_name(docs, "counted")
    counts_df = docs.withColumn(
        temp_column,
        F.arrow_udf(count_batch_tokens, from_arrow_type(schema))(utf8(text_column)),
    )
    return counts_df.withColumns(
        {field: F.col(temp_column)[field] for field in schema.names}
    ).drop(temp_column)


def prefix_token_count(prefix_tokens: str | Column, char_cnt: int | Column) -> Column:
    """Return the token count of the first ``char_cnt`` characters, or of the whole text if it is shorter."""
    return F.get(
        prefix_tokens, F.least(F.lit(char_cnt), F.size(prefix_tokens) - 1).cast("int")
    )


def longest_prefix_within(prefix_tokens: str | Column, budget: int | Column) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens."""
    return F.array_max(
        F.transform(
            prefix_tokens,
            lambda token_cnt, char_cnt: F.when(token_cnt <= budget, char_cnt),
        )
    )
