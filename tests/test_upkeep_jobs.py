"""Test the output of the restatement, repair, history and layout jobs. The malformed rows are synthetic."""

from datetime import datetime

from panelcast.plans import export_layouts, history, repairs, restatement
from panelcast.sources.readers import load, read_table
from panelcast.sources.schemas import INCIDENT_UPDATES, INCIDENTS
from tests import samples
from tests.comparing import (
    assert_same_rows,
    get_file_mtimes,
    records,
    run_named_statement,
    read_output_lines,
    collect_sorted_tuples,
)
from tests.samples import incident, update, withdrawal


def test_restated_report_shows_old_and_new_values_and_counts_date_only_records(
    spark, tmp_path
):
    incidents = [incident(1, occurred_at="10/04/2019"), incident(2), incident(3)]
    updates = [withdrawal(1, 1, 1), update(2, 1, incident(2, datetime(2019, 2, 1)))]
    data_dir = samples.write_data_dir(
        tmp_path / "in", incidents=incidents, incident_updates=updates
    )
    restatement.restate_reports(
        spark, INCIDENTS.path(data_dir), INCIDENT_UPDATES.path(data_dir), str(tmp_path)
    )
    assert read_output_lines(tmp_path / "reports" / "monthly") == [
        "label,old_value,new_value",
        "2,,1.0",
        "7,2.0,1.0",
        "10,1.0,",
    ]
    assert sorted(folder.name for folder in (tmp_path / "reports").iterdir()) == sorted(
        restatement.REPORTS
    )


def test_repairs_are_logged_and_duplicates_are_quarantined(spark, tmp_path):
    rows = [
        incident(1, block=" große str", beat="211", case_number="X"),
        incident(
            2, block="GROSSE STR", beat="UNK", case_number="X", incident_year="n/a"
        ),
        incident(3, block="GROSSE STR", beat="0312"),
        incident(4, block="xx", beat="00211"),
    ]
    path = samples.write_export(tmp_path / "in.csv", INCIDENTS, rows)
    repaired_df = repairs.load_repaired_incidents(spark, path, str(tmp_path))
    assert collect_sorted_tuples(repaired_df, "incident_id", "beat_source") == [
        (1, "given"),
        (2, "block"),
        (3, "given"),
        (4, "none"),
    ]
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path / "clean_incidents"), INCIDENTS), "incident_id"
    ) == [(1,), (3,), (4,)]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "duplicate_incidents")),
        "incident_id",
        "duplicate_of",
    ) == [(2, 1)]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "repair_log"))) == [
        (1, "beat", "211", "0211"),
        (1, "block", " große str", "GROSSE STR"),
        (2, "beat", "UNK", "0211"),
        (2, "incident_year", "n/a", "2019"),
        (4, "beat", "00211", None),
        (4, "block", "xx", None),
    ]


def test_history_is_idempotent_across_overlapping_and_replayed_batches(
    spark, tmp_path, awkward_dir
):
    updates = records(load(spark, awkward_dir, INCIDENT_UPDATES))
    incident_history = history.IncidentHistory(spark, str(tmp_path))
    incident_history.start_from(load(spark, awkward_dir, INCIDENTS))
    for batch in (updates[:300], updates[200:]):
        incident_history.apply(samples.make_df(spark, INCIDENT_UPDATES, batch))
    mtimes_before = get_file_mtimes(tmp_path)
    incident_history.apply(samples.make_df(spark, INCIDENT_UPDATES, updates))

    expected = run_named_statement(awkward_dir, "incident_version_history")
    assert_same_rows(incident_history.versions().select(*expected[0]), expected)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_as_of_returns_point_in_time_snapshot(spark, tmp_path):
    incident_history = history.IncidentHistory(spark, str(tmp_path))
    incident_history.start_from(samples.make_df(spark, INCIDENTS, [incident(1)]))
    updates = [
        update(3, 2, incident(1, beat="B")),
        update(2, 2, incident(1, beat="A")),
        withdrawal(1, 4, 1),
    ]
    incident_history.apply(samples.make_df(spark, INCIDENT_UPDATES, updates))
    snapshots = [
        collect_sorted_tuples(incident_history.as_of(datetime(2020, 10, day)), "beat")
        for day in (1, 2, 4)
    ]
    assert snapshots == [[("0111",)], [("B",)], []]


def test_each_export_file_is_validated_against_its_own_header(spark, tmp_path):
    line = samples.csv_line(list(incident(1, description="A, B").values()))
    wide_header = samples.EXPORT_HEADER + ",Latitude"
    files = {
        "a.csv": [samples.EXPORT_HEADER, line],
        "b.csv": [wide_header, line + ",1", line, wide_header, '"open'],
        "c.csv": ["x,y", ","],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    assert collect_sorted_tuples(
        export_layouts.check_export_layouts(spark, str(tmp_path / "in"), str(tmp_path))
    ) == [
        ("a.csv", 19, "standard", 0, 0, 1, 0),
        ("b.csv", 20, "other_width", 1, 1, 1, 1),
        ("c.csv", 2, "unusable", 0, 0, 1, 0),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_lines")).drop(
        "line_id"
    )
    assert collect_sorted_tuples(quarantined_df) == [
        ("b.csv", '"open', "broken"),
        ("b.csv", line, "misfit"),
    ]
    warnings = [
        warning.partition(";")[0]
        for warning in read_output_lines(tmp_path / "warnings")
    ]
    assert warnings == [
        "b.csv: the header's width is 20",
        "c.csv: the header's width is 2",
    ]
