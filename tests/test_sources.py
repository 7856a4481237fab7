from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from panelcast.operators.joins import build_key_filter
from panelcast.operators.keyed_table import KeyedTable
from panelcast.plans.updates import compact_stored_table
from panelcast.sources import workspace
from panelcast.sources.readers import MissingColumnsError, read_lines, read_table
from panelcast.sources.schemas import INCIDENTS, SERVICE_REQUESTS
from panelcast.sources.workspace import scratch_folder, get_shared_folder
from panelcast.sources.writers import write_table
from tests import samples
from tests.comparing import (
    get_file_mtimes,
    records,
    read_output_lines,
    collect_sorted_tuples,
)
from tests.samples import make_df_from_tuples

SCHEMA = "key int, value string"


def test_read_table_maps_export_headers_and_skips_repeated_headers(spark, tmp_path):
    rows = [
        samples.incident(1, description='A "B", C'),
        samples.incident(2, block=" X "),
    ]
    path = tmp_path / "export.csv"
    samples.write_export(path, INCIDENTS, rows, samples.EXPORT_HEADER)
    path.write_text(path.read_text() + samples.EXPORT_HEADER + "\n")
    assert records(read_table(spark, str(path), INCIDENTS)) == rows


def test_read_table_requires_only_requested_columns_in_any_order(spark, tmp_path):
    path = tmp_path / "requests.csv"
    path.write_text(
        "TYPE,DATE SERVICE REQUEST WAS RECEIVED,SERVICE REQUEST NUMBER\nvacant,03/09/2016,R-1\n"
    )
    requests = read_table(
        spark, str(path), SERVICE_REQUESTS, columns=["request_number", "received_date"]
    )
    assert collect_sorted_tuples(requests) == [("R-1", "03/09/2016")]
    with pytest.raises(
        MissingColumnsError, match="block, building_state, district, entry_note"
    ):
        read_table(spark, str(path), SERVICE_REQUESTS)


def test_multiline_records_require_multiline_csv_format(spark, tmp_path):
    rows = [samples.incident(1, description="TWO\nLINES")]
    path = samples.write_export(tmp_path / "export.csv", INCIDENTS, rows)
    assert records(read_table(spark, path, INCIDENTS, "multiline-csv")) == rows
    with pytest.raises(Exception, match="multiline-csv"):
        read_table(spark, path, INCIDENTS, columns=["incident_id"]).count()


def test_read_table_tolerates_unescaped_quote(spark, tmp_path):
    (tmp_path / "requests.csv").write_text(
        'request_number,entry_note\nR-1,a 5" gap\n\nR-2\n'
    )
    requests = read_table(
        spark, str(tmp_path), SERVICE_REQUESTS, columns=["request_number", "entry_note"]
    )
    assert collect_sorted_tuples(requests) == [("R-1", 'a 5" gap'), ("R-2", None)]


@pytest.mark.parametrize("input_format", ["csv", "multiline-csv"])
def test_read_table_fails_on_inconsistent_column_order_across_files(
    spark, tmp_path, input_format
):
    (tmp_path / "a.csv").write_text("request_number,received_date\nR-1,03/09/2016\n")
    (tmp_path / "b.csv").write_text("received_date,request_number\n03/10/2016,R-2\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_table(
            spark, str(tmp_path), SERVICE_REQUESTS, input_format, ["request_number"]
        ).collect()


def test_read_table_infers_parquet_format_from_folder_contents(spark, tmp_path):
    rows = [samples.incident(1)]
    write_table(
        samples.make_df(spark, INCIDENTS, rows),
        str(tmp_path / "stored"),
        ["primary_type"],
    )
    assert records(read_table(spark, str(tmp_path / "stored"), INCIDENTS)) == rows


def test_read_lines_returns_first_line_of_first_non_empty_file(spark, tmp_path):
    for name, text in {
        "a.csv": "",
        "b 100%.csv": "first\nsecond\n",
        "c.csv": "longer than the others\n" * 3,
    }.items():
        (tmp_path / name).write_text(text)
    lines, first_line = read_lines(spark, str(tmp_path))
    assert first_line == "first"
    assert lines.select("line_id").distinct().count() == 5


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    write_table(
        make_df_from_tuples(spark, SCHEMA, [(1, "a"), (2, "b")]),
        str(tmp_path / "t"),
        ["key"],
    )
    assert collect_sorted_tuples(
        write_table(
            make_df_from_tuples(spark, SCHEMA, [(None, "c")]),
            str(tmp_path / "t"),
            ["key"],
        )
    ) == [(None, "c")]


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_folder(spark, "trial") as folder:
        write_table(spark.range(1), folder)
        assert Path(folder.removeprefix("file:")).exists()
        raise ZeroDivisionError
    assert not Path(folder.removeprefix("file:")).exists()


def test_shared_folder_defaults_to_warehouse_in_local_mode(monkeypatch):
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "/tables"}
    )
    monkeypatch.setattr(workspace, "_local_folder", None)
    assert get_shared_folder(session) == "/tables/_scratch"
    workspace.set_local_folder("/chosen")
    assert get_shared_folder(session) == "/chosen"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("most_change_sets", [1, 2, 32])
def test_keyed_table_merge_applies_upserts_and_deletes(
    spark, tmp_path, most_change_sets
):
    batches = [
        {1: "a", 2: "b", 9: None},
        {2: "c", 3: "d"},
        {1: None},
        {},
        {1: "e", 3: None},
        {2: "f"},
        {2: None},
    ]
    table, expected = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], most_change_sets),
        {},
    )
    assert collect_sorted_tuples(table.read()) == []
    for batch in batches:
        table.merge(
            make_df_from_tuples(spark, SCHEMA, batch.items()),
            delete_if=F.col("value").isNull(),
        )
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())


@pytest.mark.parametrize("write", [KeyedTable.merge, KeyedTable.replace])
def test_failed_write_preserves_existing_table(spark, tmp_path, write):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(make_df_from_tuples(spark, SCHEMA, [(0, "old")]))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "int(id) AS key", "if(id < 3, 'new', raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        write(table, failing_df)

    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert collect_sorted_tuples(reopened.read()) == [(0, "old")]
    reopened.merge(make_df_from_tuples(spark, SCHEMA, [(1, "next")]))
    assert collect_sorted_tuples(reopened.read()) == [(0, "old"), (1, "next")]


def test_keyed_table_deletes_only_stale_folders_from_current_run(spark, tmp_path):
    df = make_df_from_tuples(spark, SCHEMA, [(1, "a")])
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).replace(df)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for _ in range(4):
        table.replace(df)
    assert sorted(
        int(folder.name.partition("-")[0]) for folder in tmp_path.iterdir()
    ) == [1, 4, 5]


def test_small_merges_do_not_rewrite_snapshot_until_compaction(spark, tmp_path):
    table_path = tmp_path / "store"
    table, expected = KeyedTable(
        spark, str(table_path), SCHEMA, ["key"]
    ), dict.fromkeys(range(1_000), "old")
    table.replace(make_df_from_tuples(spark, SCHEMA, expected.items()))
    snapshot_mtimes = get_file_mtimes(table_path)
    for batch_id in range(40):
        change = {batch_id % 25: None if batch_id % 7 == 0 else str(batch_id)}
        table.merge(
            make_df_from_tuples(spark, SCHEMA, change.items()),
            delete_if=F.col("value").isNull(),
            tag=str(batch_id),
        )
        expected = {key: value for key, value in (expected | change).items() if value}
    assert get_file_mtimes(*table_path.glob("*-full*")) == snapshot_mtimes
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 17
    assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert collect_sorted_tuples(
        table.read(
            build_key_filter(
                make_df_from_tuples(spark, "key int", [(3,), (4,), (900,)])
            )
        )
    ) == [(4, "29"), (900, "old")]

    old_folders = sorted(map(str, table_path.iterdir()))
    assert (
        compact_stored_table(spark, str(table_path), str(tmp_path))
        == old_folders
        == read_output_lines(tmp_path / "outdated")
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert (collect_sorted_tuples(table.read()), table.tag()) == (
        sorted(expected.items()),
        "39",
    )


def test_empty_or_repeated_merge_writes_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(make_df_from_tuples(spark, SCHEMA, [(1, "a")]), tag="first")
    mtimes_before = get_file_mtimes(tmp_path)
    table.merge(make_df_from_tuples(spark, SCHEMA, []), tag="second")
    table.merge(make_df_from_tuples(spark, SCHEMA, [(1, "a")]), tag="first")
    assert get_file_mtimes(tmp_path) == mtimes_before
