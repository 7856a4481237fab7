"""Test that streaming results match batch results regardless of arrival order, restarts and micro-batch replays."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from panelcast.models.trees import load_model, predict
from panelcast.plans.export_lines import quarantined_lines
from panelcast.plans.incidents import REQUEST_INPUT_COLUMNS
from panelcast.plans.profit_folds import build_model_rows
from panelcast.plans.weekly_features import count_requests_by_year_week
from panelcast.session import temporary_settings
from panelcast.sources.readers import load, read_table
from panelcast.sources.schemas import (
    INCIDENT_LINES,
    INCIDENT_UPDATES,
    INCIDENTS,
    SERVICE_REQUESTS,
    TRADE_BARS,
    Table,
)
from panelcast.streaming import counts, ingest, profit
from panelcast.streaming.runner import SourceOptions
from tests import samples
from tests.comparing import (
    assert_same_rows,
    get_file_mtimes,
    records,
    run_duckdb_query,
    run_named_statement,
    collect_sorted_tuples,
)
from tests.samples import bar, incident

ONE_FILE_AT_A_TIME = SourceOptions(files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_commit(commit_dir: Path, batch_id: int) -> None:
    (commit_dir / str(batch_id)).unlink()
    (commit_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def run_with_a_crash(start_job, base_dir: Path, data_dir: str, *tables: Table):
    """Run a streaming job through a simulated crash and restart.

    Split each table randomly into three files and delete the second micro-batch's commit before writing the third.
    """
    output_dir = base_dir / "out"
    splits = {}
    for table in tables:
        rows = run_duckdb_query(data_dir, f"SELECT * FROM {table.name}")
        random.Random(1).shuffle(rows)
        splits[table.name] = [rows[index::3] for index in range(3)]

    def write_splits_and_run(*indices: int):
        for table in tables:
            for index in indices:
                samples.write_parquet(
                    base_dir / table.name / f"{index}.parquet",
                    table,
                    splits[table.name][index],
                )
        return start_job(
            *(str(base_dir / table.name) for table in tables), str(output_dir)
        ).wait()

    write_splits_and_run(0, 1)
    commit_dirs = list(output_dir.glob("**/checkpoint/commits"))
    assert len(commit_dirs) == len(tables)
    for commit_dir in commit_dirs:
        delete_commit(commit_dir, 1)
    return write_splits_and_run(2)


@pytest.mark.parametrize(
    "job, tables, name",
    [
        (
            counts.follow_weekly_panel,
            [INCIDENTS, SERVICE_REQUESTS],
            "stream_weekly_beat_panel",
        ),
        (counts.follow_arrest_hours, [INCIDENTS], "stream_arrest_hour_profile"),
        (counts.follow_top_blocks, [INCIDENTS], "stream_top_blocks"),
        (counts.follow_rolling_counts, [INCIDENTS], "stream_beat_rolling_counts"),
        (
            counts.follow_distinct_requests,
            [SERVICE_REQUESTS],
            "stream_weekly_distinct_requests",
        ),
        (profit.follow_block_summaries, [TRADE_BARS], "stream_bar_block_summaries"),
    ],
)
def test_streaming_aggregates_recover_from_crash(
    spark, tmp_path, awkward_dir, job, tables, name
):
    result = run_with_a_crash(
        partial(job, spark, intake=ONE_FILE_AT_A_TIME), tmp_path, awkward_dir, *tables
    )
    assert_same_rows(result, run_named_statement(awkward_dir, name))


def test_export_lines_are_ingested_exactly_once(spark, tmp_path, awkward_dir):
    start_job = partial(ingest.follow_export_lines, spark, intake=ONE_FILE_AT_A_TIME)
    ingested_df = run_with_a_crash(start_job, tmp_path, awkward_dir, INCIDENT_LINES)
    expected_totals = run_named_statement(awkward_dir, "stream_incident_lines_ingest")
    assert_same_rows(ingest.compute_file_totals(ingested_df), expected_totals)
    assert quarantined_lines(ingested_df).count() == sum(
        row["rejected_cnt"] for row in expected_totals
    )


def test_streaming_upsert_handles_out_of_order_updates(spark, tmp_path, awkward_dir):
    start_job = partial(
        ingest.follow_incident_updates,
        spark,
        INCIDENTS.path(awkward_dir),
        intake=ONE_FILE_AT_A_TIME,
    )
    result = run_with_a_crash(start_job, tmp_path, awkward_dir, INCIDENT_UPDATES)
    assert_same_rows(result, run_named_statement(awkward_dir, "incident_upsert"))


def test_streaming_predictions_match_batch_predictions_on_final_features(
    spark, tmp_path, awkward_dir
):
    model_path = profit.train_live_model(
        spark, TRADE_BARS.path(awkward_dir), str(tmp_path)
    )

    def start_job(bars_path, output_path):
        return profit.follow_profit_predictions(
            spark, bars_path, model_path, output_path, intake=ONE_FILE_AT_A_TIME
        )

    result = run_with_a_crash(start_job, tmp_path, awkward_dir, TRADE_BARS)
    final_features = build_model_rows(load(spark, awkward_dir, TRADE_BARS)).filter(
        "year >= 2015"
    )
    expected = records(
        predict(load_model(model_path), final_features).select(*result.columns)
    )
    assert len(expected) > 100
    assert_same_rows(result, expected)


def test_pending_bar_is_scored_updated_and_retracted_as_previous_block_changes(
    spark, tmp_path
):
    steps = [
        (bar(1, 11, 5), []),
        (bar(1, 10, 2, "2014-12"), [(11, 2)]),
        (bar(1, 10, 7, "2014-12"), [(11, 7)]),
        (bar(1, 9, 3e9, "2014-12"), []),
    ]
    (tmp_path / "in").mkdir()
    options = SourceOptions(interval="100 milliseconds")
    job = profit.follow_profit_predictions(
        spark, str(tmp_path / "in"), None, str(tmp_path / "out"), intake=options
    )
    try:
        for index, (new_bar, expected) in enumerate(steps):
            staged_file = Path(
                samples.write_parquet(tmp_path / "next.parquet", TRADE_BARS, [new_bar])
            )
            staged_file.rename(tmp_path / "in" / f"{index}.parquet")
            job.streams[0].processAllAvailable()
            assert collect_sorted_tuples(job.read(), "bar_num", "p_last") == expected
    finally:
        job.stop()


def test_saved_random_forest_outperforms_mean_baseline_on_streamed_bars(
    spark, generated_dir
):
    valid_rows = [
        row
        for row in run_named_statement(generated_dir, "bar_profit_features")
        if None not in row.values()
    ]
    train_labels = [row["profit"] for row in valid_rows if row["year"] < 2015]
    rows = profit.stream_profit_scoring(spark, generated_dir).collect()
    expected = [
        (row["trade_id"], row["bar_num"], row["profit"], row["p_last"])
        for row in valid_rows
        if row["year"] >= 2015
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    train_mean = sum(train_labels) / len(train_labels)
    assert (
        sum((row.profit - row.prediction) ** 2 for row in rows)
        < sum((row.profit - train_mean) ** 2 for row in rows) / 2
    )


def test_streams_accept_csv_exports(spark, tmp_path):
    (tmp_path / "in").mkdir()
    rows = [incident(1, description='A "B", C'), incident(2)]
    samples.write_export(
        tmp_path / "in" / "a.csv", INCIDENTS, rows, samples.EXPORT_HEADER
    )
    paths = (str(tmp_path / "in"), str(tmp_path / "top"))
    csv_options = SourceOptions(file_format="csv")
    assert collect_sorted_tuples(
        counts.follow_top_blocks(spark, *paths, intake=csv_options).wait()
    ) == [(2019, 1, "001XX N ELM ST", 2)]
    lines = ingest.follow_export_lines(
        spark, str(tmp_path / "in"), str(tmp_path / "lines"), csv_options
    ).wait()
    assert collect_sorted_tuples(
        ingest.compute_file_totals(lines).drop("last_occurred_at")
    ) == [("a.csv", 1, 2, 0)]


def test_stream_matches_batch_on_reordered_columns_and_repeated_headers(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    header = "Date Service Request Was Received,Kind,Service Request Number\n"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f"{header}03/09/2016,vacant,R-1\n{header}03/10/2016,,R-2\n"
    )
    paths = (str(input_dir), str(tmp_path / "out"))
    csv_options = SourceOptions(file_format="csv")
    batch_result = count_requests_by_year_week(
        read_table(
            spark, str(input_dir), SERVICE_REQUESTS, columns=REQUEST_INPUT_COLUMNS
        )
    )
    assert (
        collect_sorted_tuples(
            counts.follow_distinct_requests(spark, *paths, csv_options).wait()
        )
        == collect_sorted_tuples(batch_result)
        == [(2016, 10, 2)]
    )

    (input_dir / "b.csv").write_text(
        "Service Request Number,Kind,Date Service Request Was Received\nR-3,,03/11/2016\n"
    )
    with pytest.raises(StreamingQueryException, match="header with other columns"):
        counts.follow_distinct_requests(spark, *paths, csv_options).wait()


def test_replayed_batch_writes_nothing(spark, tmp_path, awkward_dir):
    profit.follow_block_summaries(
        spark, TRADE_BARS.path(awkward_dir), str(tmp_path)
    ).wait()
    mtimes_before = get_file_mtimes(tmp_path / "table")
    delete_commit(tmp_path / "checkpoint" / "commits", 0)
    replay_job = profit.follow_block_summaries(
        spark, TRADE_BARS.path(awkward_dir), str(tmp_path)
    )
    replay_job.wait()
    assert (
        replay_job.streams[0].recentProgress[0].numInputRows > 0
        and get_file_mtimes(tmp_path / "table") == mtimes_before
    )
    assert all(replay_job.streams[0].id in file.parent.name for file in mtimes_before)


def test_live_scorer_respects_folder_limit_and_handles_late_bar(spark, tmp_path):
    batches = [
        [
            bar(trade_id, bar_num, bar_num + trade_id)
            for bar_num in (9, 10, 11, 12)
            if (trade_id, bar_num) != (0, 10)
        ]
        for trade_id in range(6)
    ]
    batches.append([bar(0, 10, 77), bar(5, 13, 1)])
    scorer = profit.LiveScorer(spark, None, str(tmp_path), 2015, most_folders=3)
    for batch_id, bars in enumerate(batches):
        scorer.add_batch(samples.make_df(spark, TRADE_BARS, bars), batch_id)
        for log in (scorer.bar_log, scorer.totals_log):
            assert (
                len({Path(file).parent for file in log.written_rows().inputFiles()})
                <= 3
            )
    batch_result = predict(
        None, build_model_rows(samples.make_df(spark, TRADE_BARS, sum(batches, [])))
    )
    assert collect_sorted_tuples(scorer.predictions()) == collect_sorted_tuples(
        batch_result, *scorer.predictions().columns
    )
    assert (0, 11, 77) in collect_sorted_tuples(
        scorer.predictions(), "trade_id", "bar_num", "p_last"
    )


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, tmp_path, awkward_dir
):
    options = SourceOptions(state_partitions=3)
    job = counts.follow_top_blocks(
        spark, INCIDENTS.path(awkward_dir), str(tmp_path), intake=options
    )
    job.wait()
    state_operator = job.streams[0].lastProgress.stateOperators[0]
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert state_operator.numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_failure_stops_other_stream(spark, tmp_path, awkward_dir):
    (tmp_path / "requests.parquet").write_text("made up for the test, and not Parquet")
    paths = (
        INCIDENTS.path(awkward_dir),
        str(tmp_path / "requests.parquet"),
        str(tmp_path / "out"),
    )
    with pytest.raises(StreamingQueryException):
        counts.follow_weekly_panel(
            spark, *paths, intake=SourceOptions(interval="1 second")
        ).wait()
    assert spark.streams.active == []
