import pytest

from panelcast import catalog, cli
from panelcast.sources.schemas import INCIDENTS, SERVICE_REQUESTS, TRADE_BARS
from tests.comparing import assert_same_rows, run_named_statement, read_output_lines


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master, settings: spark)


def test_list_prints_all_jobs_and_queries(capsys):
    cli.main(["list"])
    listed_names = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    }
    assert listed_names == {*catalog.get_jobs(), *catalog.get_queries()}


def test_job_accepts_path_options(tmp_path, awkward_dir):
    cli.main(
        [
            "run",
            "publish_monthly_profile",
            "--incidents",
            INCIDENTS.path(awkward_dir),
            "--output",
            str(tmp_path),
        ]
    )
    assert len(read_output_lines(tmp_path / "monthly_profile")) == 13


def test_job_accepts_custom_year_range(tmp_path, awkward_dir):
    path_args = ["--bars", TRADE_BARS.path(awkward_dir), "--output", str(tmp_path)]
    cli.main(["run", "backtest_last_value", *path_args, "--years", "2014-2015"])
    assert [line[:6] for line in read_output_lines(tmp_path / "folds")[1:]] == [
        "2014,1",
        "2014,7",
        "2015,1",
        "2015,7",
    ]
    assert read_output_lines(tmp_path / "summary")[0] == "avg_mape,min_mape,max_mape"


def test_streaming_job_stops_after_processing_available_data(
    spark, tmp_path, awkward_dir
):
    path_args = ["--incidents", INCIDENTS.path(awkward_dir), "--output", str(tmp_path)]
    cli.main(["run", "follow_top_blocks", *path_args, "--k", "1"])
    expected = [
        row
        for row in run_named_statement(awkward_dir, "stream_top_blocks")
        if row["rank"] == 1
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/table/*"), expected)


def test_query_prints_results_or_writes_parquet(spark, tmp_path, awkward_dir, capsys):
    cli.main(["query", "era_yearly_counts", "--data", awkward_dir])
    assert "era_position" in capsys.readouterr().out
    cli.main(
        ["query", "era_yearly_counts", "--data", awkward_dir, "--output", str(tmp_path)]
    )
    output_df = spark.read.parquet(str(tmp_path / "era_yearly_counts"))
    assert_same_rows(output_df, run_named_statement(awkward_dir, "era_yearly_counts"))


def test_input_schema_mismatch_exits_with_error_message(tmp_path, awkward_dir, capsys):
    path_args = [
        "--incidents",
        SERVICE_REQUESTS.path(awkward_dir),
        "--output",
        str(tmp_path),
    ]
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["run", "load_incidents", *path_args])
    assert exc_info.value.code == 1
    assert "lacks the columns" in capsys.readouterr().err
