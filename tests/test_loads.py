"""Tests for loads, exports and the change feed. The malformed values are synthetic."""

from datetime import datetime

import pytest

from panelcast.operators.keyed_table import KeyedTable
from panelcast.plans import export_lines, loads, updates
from panelcast.plans.bar_features import build_profit_features
from panelcast.plans.locations import busiest_prefixes
from panelcast.plans.profiles import arrest_profiles, monthly_profile
from panelcast.plans.weekly_features import (
    count_incidents_by_cell,
    build_forecast_features,
)
from panelcast.sources.readers import (
    InputError,
    MissingColumnsError,
    to_export_format,
    load,
    read_lines,
    read_table,
)
from panelcast.sources.schemas import (
    INCIDENT_LINES,
    INCIDENT_UPDATES,
    INCIDENTS,
    SERVICE_REQUESTS,
    TRADE_BARS,
)
from panelcast.sources.writers import write_table
from tests import samples
from tests.comparing import (
    assert_same_rows,
    records,
    run_named_statement,
    collect_sorted_tuples,
)
from tests.samples import incident, update, withdrawal


def test_ingest_casts_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    valid_line = samples.csv_line(
        list(incident(7, x_coordinate="12", domestic="N").values())
    )
    lines = [
        samples.EXPORT_HEADER,
        '1,"unclosed',
        valid_line,
        samples.EXPORT_HEADER,
        "x" + valid_line,
    ]
    rows = [
        {"line_id": line_id, "file_name": "a.csv", "line_text": line}
        for line_id, line in enumerate(lines)
    ]
    path = samples.write_parquet(tmp_path / "lines.parquet", INCIDENT_LINES, rows)
    for _ in range(2):
        stored_df = export_lines.ingest_lines(spark, path, str(tmp_path))

    valid_df = export_lines.select_valid_incidents(stored_df)
    assert set(INCIDENTS.columns) <= set(valid_df.columns)
    assert collect_sorted_tuples(
        valid_df, "incident_id", "x_coordinate", "domestic", "incident_year"
    ) == [(7, 12, False, 2019)]
    quarantined = [
        (1, "a.csv", lines[1], "malformed"),
        (4, "a.csv", lines[4], "bad_id"),
    ]
    assert (
        collect_sorted_tuples(export_lines.quarantined_lines(stored_df)) == quarantined
    )


def test_typed_table_is_partitioned_by_year_and_overwritten_on_rerun(spark, tmp_path):
    for years in (["2001"], ["2019", "n/a"]):
        rows = [
            incident(incident_id, incident_year=year)
            for incident_id, year in enumerate(years)
        ]
        stored_df = loads.load_incidents(
            spark,
            samples.write_export(tmp_path / "in.csv", INCIDENTS, rows),
            str(tmp_path),
        )
    assert collect_sorted_tuples(stored_df, "incident_id", "year") == [
        (0, 2019),
        (1, None),
    ]
    assert (tmp_path / "typed_incidents" / "year=2019").is_dir()


@pytest.mark.parametrize(
    "job, table, column",
    [(loads.load_incidents, INCIDENTS, "beat"), (loads.load_bars, TRADE_BARS, "var45")],
)
def test_load_fails_before_writing_when_column_is_missing(
    spark, tmp_path, awkward_dir, job, table, column
):
    write_table(load(spark, awkward_dir, table).drop(column), str(tmp_path / "in"))
    with pytest.raises(MissingColumnsError, match=f"lacks the columns: {column}"):
        job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_every_bar_is_either_loaded_or_quarantined_unchanged(
    spark, tmp_path, awkward_dir
):
    for _ in range(2):
        totals_df = loads.load_bars(spark, TRADE_BARS.path(awkward_dir), str(tmp_path))
    bars_df = load(spark, awkward_dir, TRADE_BARS)
    assert sum(row.bar_cnt for row in totals_df.collect()) == bars_df.count()
    assert (
        spark.read.parquet(str(tmp_path / "quarantined_bars"))
        .select(*bars_df.columns)
        .exceptAll(bars_df)
        .isEmpty()
    )
    assert (
        dict(
            spark.read.parquet(str(tmp_path / "typed_bars" / "period=2015-01")).dtypes
        )["var78"]
        == "double"
    )


def test_load_bars_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    path = samples.write_export(
        tmp_path / "bars.csv",
        TRADE_BARS,
        [samples.bar(1, bar_num, 0) for bar_num in (1, 2, 3)],
    )
    original_typed_bars = loads.typed_bars
    monkeypatch.setattr(
        loads,
        "typed_bars",
        lambda bars_df: original_typed_bars(bars_df).filter("bar_num > 1"),
    )
    with pytest.raises(RuntimeError, match="Read 3 bars .* but stored 2"):
        loads.load_bars(spark, path, str(tmp_path))


def test_every_request_is_either_registered_or_quarantined(
    spark, tmp_path, awkward_dir
):
    register_df = loads.load_requests(
        spark, SERVICE_REQUESTS.path(awkward_dir), str(tmp_path)
    )
    quarantined = spark.read.parquet(str(tmp_path / "quarantined_requests")).collect()
    assert {row.reason for row in quarantined} == {"no_number", "unreadable_date"}
    registered_cnt = sum(row.row_cnt for row in register_df.collect())
    assert (
        registered_cnt + len(quarantined)
        == load(spark, awkward_dir, SERVICE_REQUESTS).count()
    )


def test_csv_export_round_trips_losslessly(spark, tmp_path):
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        " a ",
        "\\",
        '"',
        '""',
        'a\\"b',
        "\0",
        "\ufeffa",
        "#",
        "null",
        ",",
        "😀",
    ]
    texts.append("x" * 99_999)
    rows = [
        incident(
            incident_id,
            case_number=text,
            description=text,
            updated_on=text,
            incident_year=year,
        )
        for incident_id, (text, year) in enumerate(
            zip(texts, ["2017", "2018", None] * 5)
        )
    ]
    rows.append({name: name for name in INCIDENTS.columns} | {"incident_id": -1})
    path = samples.write_parquet(tmp_path / "incidents.parquet", INCIDENTS, rows)
    for _ in range(2):
        assert_same_rows(loads.export_incidents(spark, path, str(tmp_path)), rows)


def test_large_export_is_split_into_files_for_parallel_reads(spark, tmp_path):
    row_cnt = 200_002
    path = str(tmp_path / "incidents.parquet")
    column_exprs = {
        "incident_id": "id",
        "incident_year": "string(2017 + id % 2)",
        "description": r"'two\nlines'",
    }
    columns = (
        f"{column_exprs.get(name, 'string(NULL)')} AS {name}"
        for name in INCIDENTS.columns
    )
    spark.range(row_cnt, numPartitions=1).selectExpr(*columns).write.parquet(path)
    exported_df = loads.export_incidents(spark, path, str(tmp_path))
    assert collect_sorted_tuples(
        exported_df.groupBy("_metadata.file_name").count(), "count"
    ) == [(1,), (1,), (100_000,), (100_000,)]
    totals_df = exported_df.selectExpr(
        "count(DISTINCT incident_id)", r"count_if(description = 'two\nlines')"
    )
    assert collect_sorted_tuples(totals_df) == [(row_cnt, row_cnt)]


def test_upsert_ignores_stale_and_duplicate_updates(spark, tmp_path):
    store = updates.IncidentStore(spark, str(tmp_path))
    store.start_from(
        samples.make_df(
            spark, INCIDENTS, [incident(incident_id) for incident_id in (1, 2, 3)]
        )
    )
    recent = [
        update(5, 9, incident(1, beat=None)),
        withdrawal(6, 9, 2),
        withdrawal(7, 9, 8),
        update(1, 9, incident(4)),
    ]
    stale = [
        update(4, 9, incident(1, beat="OLD")),
        update(9, 8, incident(2)),
        update(8, 8, incident(8)),
    ]
    for batch in (recent, stale, recent + recent):
        store.apply(samples.make_df(spark, INCIDENT_UPDATES, batch))
        current_rows = collect_sorted_tuples(
            store.current(), "incident_id", "beat", "last_update_id"
        )
        assert current_rows == [(1, None, 5), (3, "0111", None), (4, "0111", 1)]
    assert len(list(tmp_path.iterdir())) == 2

    store.apply(samples.make_df(spark, INCIDENT_UPDATES, [update(2, 10, incident(2))]))
    assert (2, 2) in collect_sorted_tuples(
        store.current(), "incident_id", "last_update_id"
    )


def test_merged_table_is_published_for_downstream_jobs(spark, tmp_path, awkward_dir):
    store_path = str(tmp_path / "store")
    with pytest.raises(FileNotFoundError):
        updates.publish_current_incidents(spark, store_path, str(tmp_path))
    updates.upsert_incidents(
        spark,
        INCIDENTS.path(awkward_dir),
        INCIDENT_UPDATES.path(awkward_dir),
        store_path,
    )
    published_df = updates.publish_current_incidents(spark, store_path, str(tmp_path))
    assert_same_rows(published_df, run_named_statement(awkward_dir, "incident_upsert"))
    assert (
        read_table(spark, str(tmp_path / "current_incidents"), INCIDENTS).count()
        == published_df.count()
    )


def test_incremental_refresh_matches_full_recount_with_overlapping_batches(
    spark, tmp_path, awkward_dir
):
    feed = records(load(spark, awkward_dir, INCIDENT_UPDATES))
    for batch_id, batch in enumerate([feed[:300], feed[200:], feed]):
        path = samples.write_parquet(
            tmp_path / f"feed{batch_id}.parquet", INCIDENT_UPDATES, batch
        )
        changed_df = updates.refresh_weekly_counts(
            spark, INCIDENTS.path(awkward_dir), path, str(tmp_path)
        )
        assert changed_df.isEmpty() == (batch is feed)

    merged_df = samples.make_df(
        spark, INCIDENTS, run_named_statement(awkward_dir, "incident_upsert")
    )
    assert collect_sorted_tuples(
        updates.get_weekly_counts_table(spark, str(tmp_path)).read()
    ) == collect_sorted_tuples(count_incidents_by_cell(merged_df))


def test_refresh_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    weekly = updates.WeeklyCounts(spark, str(tmp_path))
    weekly.start_from(
        samples.make_df(spark, INCIDENTS, [incident(1), incident(2), incident(3)])
    )
    monkeypatch.setattr(weekly.counts, "merge", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        weekly.apply(
            samples.make_df(
                spark, INCIDENT_UPDATES, [update(1, 1, incident(1, beat="0999"))]
            )
        )

    KeyedTable.open(spark, str(tmp_path / "placements")).compact()
    weekly = updates.WeeklyCounts(spark, str(tmp_path))
    weekly.apply(samples.make_df(spark, INCIDENT_UPDATES, [withdrawal(2, 1, 2)]))
    assert collect_sorted_tuples(weekly.counts.read(), "beat", "incident_cnt") == [
        ("0111", 1),
        ("0999", 1),
    ]


def test_analyses_match_on_typed_and_raw_incidents(spark, tmp_path, awkward_dir):
    loads.load_incidents(spark, INCIDENTS.path(awkward_dir), str(tmp_path))
    typed_df = read_table(spark, str(tmp_path / "typed_incidents"), INCIDENTS)
    raw_df = load(spark, awkward_dir, INCIDENTS)
    requests_df = load(spark, awkward_dir, SERVICE_REQUESTS)
    for analysis in (
        monthly_profile,
        arrest_profiles,
        busiest_prefixes,
        lambda df: build_forecast_features(df, requests_df),
    ):
        assert (
            collect_sorted_tuples(analysis(typed_df))
            == collect_sorted_tuples(analysis(raw_df))
            != []
        )


def test_profit_features_match_on_typed_and_raw_bars(spark, tmp_path, awkward_dir):
    loads.load_bars(spark, TRADE_BARS.path(awkward_dir), str(tmp_path))
    typed_df = read_table(spark, str(tmp_path / "typed_bars"), TRADE_BARS)
    expected = run_named_statement(awkward_dir, "bar_profit_features")
    assert_same_rows(build_profit_features(typed_df), expected)
    for bars_df in (typed_df, load(spark, awkward_dir, TRADE_BARS)):
        assert_same_rows(
            build_profit_features(bars_df, years=range(2015, 2016)),
            [row for row in expected if row["year"] == 2015],
        )


def test_ingested_lines_can_be_analysed_and_reexported(spark, tmp_path):
    # The first incident falls in a daylight saving time gap in the session time zone.
    rows = [
        incident(1, datetime(2016, 3, 13, 2, 30)),
        incident(2, arrest=None),
        incident(3, x_coordinate="7"),
    ]
    export_lines.ingest_lines(
        spark, samples.write_export(tmp_path / "in.csv", INCIDENTS, rows), str(tmp_path)
    )
    typed_df = read_table(
        spark, str(tmp_path / "classified_lines" / "status=ok"), INCIDENTS
    )
    assert collect_sorted_tuples(monthly_profile(typed_df), "month", "avg_count") == [
        (3, 1),
        (7, 2),
    ]
    assert_same_rows(to_export_format(typed_df, INCIDENTS), rows)


def test_parsing_rejects_extra_fields_unless_field_count_is_set(spark, tmp_path):
    line = samples.csv_line([*incident(1).values(), "41.9", "-87.6"])
    (tmp_path / "wide.csv").write_text(
        f"{samples.EXPORT_HEADER},Latitude,Longitude\n{line}\n"
    )
    with pytest.raises(InputError, match="21 fields, not 19"):
        export_lines.parse_raw_records(*read_lines(spark, str(tmp_path)))
    assert collect_sorted_tuples(
        export_lines.parse_raw_records(
            *read_lines(spark, str(tmp_path)), field_count=21
        ),
        "beat",
    ) == [("0111",)]
