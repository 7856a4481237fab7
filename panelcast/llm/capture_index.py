"""Build the capture history of every URL in a set of WARC archives with an external merge sort of their index lines.

1. Tasks read the archives and write *runs*: bounded, independently sorted lists of index lines.
2. Splitters partition all runs into the same key ranges. Splitters are whole lines, so a heavily skewed URL spans
   several ranges.
3. For each range, a loser tree merges its slices of the runs (Knuth, The Art of Computer Programming, 5.4.1).
4. One summary row per range gives the offsets that convert local positions to global and per-URL positions.

Lines use the CDXJ format ``url_key timestamp {json}``. They are ASCII, and sorting them is the same as sorting by field.
"""

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import hash_partition_id, required_partition_count, stage
from panelcast.llm.warc import (
    CAPTURE_FIELDS,
    iter_archive_captures,
    repartition_archives,
)
from panelcast.llm.warc_records import Capture, percent_encode_url
from panelcast.operators.ranking import number_rows
from panelcast.sources.readers import create_local_dataframe
from panelcast.sources.workspace import scratch_folder

_URL_PARTS = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?"
    r"(?P<host>[^/?#]*?)(?P<port>:\d*)?(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_SAMPLE_PER_RANGE = 16
# Splitters and range summaries are collected to the driver, so cap the range count and grow the range size instead.
_MAX_RANGES = 200_000


def build_capture_index(
    archives: DataFrame, run_lines: int = 20_000, range_lines: int = 20_000
) -> DataFrame:
    """Build a globally ordered index with one row per response or revisit in the files listed in column ``archive``.

    Captures are ordered by ``url_key``, ``timestamp`` (14 digits) and page id (nulls first). ``index_position`` is the
    1-based global position, and ``capture_no`` the 1-based position within a URL key. The other columns hold record
    metadata, including its location (``archive``, ``offset``, ``length``). Empty input produces an empty result.
    """
    with scratch_folder(archives.sparkSession, "capture-runs") as scratch_dir:
        sorted_runs = repartition_archives(archives).mapInArrow(
            partial(_build_sorted_runs, run_lines), "lines array<string>"
        )
        runs = stage(
            sorted_runs.withColumn("line_cnt", F.size("lines")), "runs", scratch_dir
        )
        partition_by_range = partial(
            _partition_runs, _sample_range_bounds(runs, range_lines)
        )
        slices = runs.select("lines").mapInArrow(
            partition_by_range, "range int, lines array<string>"
        )
        schema = (
            "range int, place bigint, url_key string, place_in_key bigint, line string"
        )
        merged = stage(
            slices.groupBy("range").applyInArrow(_merge_range, schema), "capture-index"
        )

    parts = F.split("line", " ", 3)
    is_first_key = F.col("place") == F.col("place_in_key")
    return merged.join(F.broadcast(_compute_range_offsets(merged)), "range").select(
        (F.col("lines_before") + F.col("place")).alias("index_position"),
        "url_key",
        parts[1].alias("timestamp"),
        (
            F.col("place_in_key")
            + F.when(is_first_key, F.col("key_lines_before")).otherwise(0)
        ).alias("capture_no"),
        F.inline(F.array(F.from_json(parts[2], CAPTURE_FIELDS))),
    )


def url_key(url: str | None) -> str:
    """Canonicalize a URL to a SURT-style sort key, such as ``org,example)/page?a=1&b=2``.

    Lowercases the URL, strips the scheme, user info, ``www``, default ports and fragment, and sorts query parameters.
    """
    uri = percent_encode_url(url).lower()
    if not (match := _URL_PARTS.fullmatch(uri)):
        return uri
    host, port, path, query = match.groups("")
    authority = ",".join(reversed(host.strip(".").split("."))) + (
        "" if port in (":", ":80", ":443") else port
    )
    return f"{authority}){path or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


def merge_runs(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Perform a k-way merge of sorted runs with a loser tree.

    Each internal node compares two run heads and stores the loser. After the overall winner is emitted, only the
    path from its leaf to the root is updated, at one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    run_count = len(heads)

    def is_less(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    # Node i compares the winners of nodes 2i and 2i + 1. The leaf for run r is at index run_count + r.
    winners = [0] * run_count + list(range(run_count))
    losers = [0] * run_count
    for node in range(run_count - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if is_less(right, left) else (left, right)
        )

    winner = winners[1] if run_count else None
    while run_count and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = run_count + winner
        while node := node // 2:
            if is_less(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _format_index_line(archive: str, capture: Capture) -> str:
    sort_key = "" if capture.page_id is None else f"{capture.page_id + (1 << 63):016x}"
    fields = {"order": sort_key, **capture._asdict(), "archive": archive}
    del fields["payload"]
    return f"{url_key(capture.url)} {re.sub(r'[^0-9]', '', capture.date)[:14]} {json.dumps(fields)}"


def _build_sorted_runs(
    run_lines: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lines in batched(
        (_format_index_line(*entry) for entry in iter_archive_captures(batches)),
        run_lines,
    ):
        yield pa.record_batch({"lines": [sorted(lines)]})


def _sample_range_bounds(runs: DataFrame, range_lines: int) -> list[str]:
    """Pick range bounds about ``range_lines`` lines apart from a uniform hash sample. They only affect load balance."""
    range_lines = max(
        range_lines,
        required_partition_count(runs.agg(F.sum("line_cnt")).first()[0], _MAX_RANGES),
    )
    lines = runs.select(F.explode("lines").alias("line"))
    sample = lines.filter(
        hash_partition_id(
            required_partition_count(range_lines, _SAMPLE_PER_RANGE), "line"
        )
        == 0
    )
    numbered = number_rows(sample, ["line"], "number")
    return sorted(
        row.line
        for row in numbered.filter(F.col("number") % _SAMPLE_PER_RANGE == 0).collect()
    )


def _partition_runs(
    splitters: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for run in (run.as_py() for batch in batches for run in batch["lines"]):
        slices, start = {}, 0
        while start < len(run):
            range_id = bisect_right(splitters, run[start])
            end = (
                bisect_left(run, splitters[range_id], start)
                if range_id < len(splitters)
                else len(run)
            )
            slices[range_id], start = run[start:end], end
        yield pa.record_batch(
            {
                "range": pa.array(list(slices), pa.int32()),
                "lines": list(slices.values()),
            }
        )


def _merge_range(slices: pa.Table) -> pa.Table:
    lines = list(merge_runs(slices["lines"].to_pylist()))
    keys = [line.partition(" ")[0] for line in lines]
    return pa.table(
        {
            "range": pa.repeat(slices["range"][0], len(lines)),
            "place": range(1, len(lines) + 1),
            "url_key": keys,
            "place_in_key": [
                position
                for _, captures in groupby(keys)
                for position, _ in enumerate(captures, 1)
            ],
            "line": lines,
        }
    )


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """For each range, count all preceding lines and the preceding lines that share its first URL key."""
    last_key_lines = F.max_by("place_in_key", "place")
    summaries = merged.groupBy("range").agg(
        F.count("*"), F.min("url_key"), F.max("url_key"), last_key_lines
    )
    offsets = []
    line_offset = 0
    prev_key = None
    prev_key_count = 0
    for range_id, line_count, first_key, last_key, last_key_count in sorted(
        summaries.collect()
    ):
        key_offset = prev_key_count if first_key == prev_key else 0
        offsets.append(
            {
                "range": range_id,
                "lines_before": line_offset,
                "key_lines_before": key_offset,
            }
        )
        line_offset += line_count
        prev_key = last_key
        prev_key_count = last_key_count + (key_offset if last_key == first_key else 0)
    return create_local_dataframe(
        merged.sparkSession,
        offsets,
        "range int, lines_before bigint, key_lines_before bigint",
    )
