"""Test WARC archive round trips and compare the merged index with an in-memory sort. All pages are synthetic."""

import gzip
import hashlib
import io
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm.capture_index import build_capture_index, merge_runs, url_key
from panelcast.llm.capture_lookup import with_payloads
from panelcast.llm.warc import read_archives, write_archives
from panelcast.llm.warc_records import Page, build_page_record, read_captures
from tests.llm.corpus import random_prose, table

PAGES_SCHEMA = "page_id bigint, url string, html string, seconds bigint"


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    rng = random.Random(1)
    bodies = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        "WARC/1.1\r\n\r\n\x00" * 20,
        random_prose(rng, 4),
    ] * 20
    bodies += [random_prose(rng, 3) for _ in range(200)] + [random_prose(rng, 20_000)]
    urls = ["http://www.example.org/hot"] * 9 + [
        None,
        "",
        "http://[",
        "https://b.example.com/é x\r\nInjected: 1",
    ]
    urls += [f"https://example.com/{n}" for n in range(12)]
    page_ids = rng.sample(range(-500, 500), len(bodies))
    rows = [
        (
            page_id,
            rng.choice(urls),
            body,
            rng.choice([None, 1, 1_710_039_600, 1_720_000_000]),
        )
        for page_id, body in zip(page_ids, bodies)
    ]
    return [*rows, rows[-2], (None, urls[0], bodies[5], 1)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("crawl") / "my archives"


@pytest.fixture(scope="module")
def archives(spark, pages, folder):
    pages_df = table(spark, pages, PAGES_SCHEMA).withColumns(
        {"digest": F.lit(1), "date": F.lit(2)}
    )
    return write_archives(
        pages_df, str(folder), F.timestamp_seconds("seconds"), max_archive_bytes=20_000
    )


@pytest.fixture(scope="module")
def index(archives):
    return build_capture_index(archives, run_lines=30, range_lines=25)


def test_pages_round_trip_as_responses_or_revisits_of_first_occurrence(pages, archives):
    expected = []
    for page_id, _, html, _ in pages:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, body, _ in pages
            if other_id is not None and (body or "") == (html or "")
        )
        is_revisit = (
            page_id is not None and len(payload) >= 100 and canonical_id < page_id
        )
        record_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    result_df = read_archives(archives).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_archives_are_valid_gzip_with_unique_and_resolvable_record_ids(
    pages, archives, folder
):
    files = list(folder.glob("*.warc.gz"))
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    record_ids = re.findall(rb"\r\nWARC-Record-ID: (\S+)", content)
    assert len(files) == archives.count() > 3 and b"\r\nInjected" not in content
    assert len(set(record_ids)) == len(pages) + len(files)
    assert set(re.findall(rb"\r\nWARC-Refers-To: (\S+)", content)) < set(record_ids)


def test_index_is_globally_sorted_when_url_spans_ranges(pages, index, folder):
    def format_timestamp(seconds: int | None) -> str:
        return datetime.fromtimestamp(seconds or 0, UTC).strftime("%Y%m%d%H%M%S")

    expected = [
        (url_key(url), format_timestamp(seconds), page_id)
        for page_id, url, _, seconds in pages
    ]
    expected.sort(
        key=lambda capture: (*capture[:2], capture[2] is not None, capture[2])
    )
    actual = index.orderBy("index_position").collect()
    assert [(row.url_key, row.timestamp, row.page_id) for row in actual] == expected

    capture_counts = Counter()
    for position, row in enumerate(actual, 1):
        capture_counts[row.url_key] += 1
        assert (row.index_position, row.capture_no) == (
            position,
            capture_counts[row.url_key],
        )
        record_bytes = (folder / row.archive.rpartition("/")[2]).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert [
            capture.page_id for capture in read_captures(io.BytesIO(record_bytes))
        ] == [row.page_id]


def test_payload_lookup_resolves_responses_and_revisits(pages, index):
    result_df = with_payloads(
        index.withColumn("payload", F.lit("stale")), index
    ).select("page_id", "payload")
    expected = [(page_id, (html or "").encode()) for page_id, _, html, _ in pages]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_revisit_payload_is_null_when_response_is_not_indexed(index):
    revisits_df = index.filter("record_type = 'revisit'")
    assert Counter(
        row.payload for row in with_payloads(revisits_df, revisits_df).collect()
    ) == {None: revisits_df.count()}


def test_existing_archives_are_not_overwritten(spark, archives, folder):
    with pytest.raises(FileExistsError):
        write_archives(table(spark, [], PAGES_SCHEMA), str(folder))


def test_empty_input_produces_empty_index(spark, tmp_path):
    index_df = build_capture_index(
        write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    )
    assert index_df.collect() == with_payloads(index_df, index_df).collect() == []


def test_truncated_archive_raises_error():
    record = build_page_record(
        Page(1, "http://example.org/", "2024-01-01T00:00:00Z"),
        b"body",
        "0" * 64,
        0,
        None,
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(read_captures(io.BytesIO(record + record[:-3])))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.org:443/A?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://someone@blog.example.org:8080", "org,example,blog:8080)/"),
        ("not a url", "not%20a%20url"),
        (None, "about:blank"),
    ],
)
def test_url_key_returns_canonical_form(url, key):
    assert url_key(url) == key


@given(st.lists(st.lists(st.text("ab", max_size=3)).map(sorted), max_size=12))
def test_loser_tree_merge_matches_full_sort(runs):
    assert list(merge_runs(runs)) == sorted(line for run in runs for line in run)
